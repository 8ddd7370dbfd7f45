-- Per athlete over distinct workouts: count, total duration, total calories, first and last start.
WITH w AS (SELECT DISTINCT athlete, workout_id, duration_s, calories, start_ts FROM hr_workouts)
SELECT athlete, count(*) AS workouts, coalesce(sum(duration_s), 0) AS duration_s,
       coalesce(sum(calories), 0) AS calories, min(start_ts) AS first_ts, max(start_ts) AS last_ts
FROM w GROUP BY athlete
