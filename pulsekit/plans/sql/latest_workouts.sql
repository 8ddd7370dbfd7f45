-- The ten latest distinct workouts by start timestamp.
WITH w AS (SELECT DISTINCT athlete, workout_id, start_ts, sport FROM hr_workouts)
SELECT row_number() OVER (ORDER BY start_ts DESC, athlete, workout_id)::INTEGER AS rank,
       athlete, workout_id, start_ts, sport
FROM w ORDER BY start_ts DESC, athlete, workout_id LIMIT 10
