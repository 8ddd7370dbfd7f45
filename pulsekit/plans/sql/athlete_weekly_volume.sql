-- Per athlete and ISO week (its Monday) over stored keys, each key once (largest values of its rows).
WITH w AS (
  SELECT athlete, workout_id, min(workout_date) AS workout_date, max(duration_s) AS duration_s,
         max(distance_km) AS distance_km, max(calories) AS calories
  FROM hr_workouts GROUP BY athlete, workout_id)
SELECT athlete, date_trunc('week', workout_date)::DATE AS week, count(*) AS workouts,
       coalesce(sum(duration_s), 0) AS duration_s, coalesce(sum(distance_km), 0.0) AS distance_km,
       coalesce(sum(calories), 0) AS calories
FROM w GROUP BY ALL
