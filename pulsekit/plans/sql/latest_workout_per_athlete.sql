-- Each athlete's latest workout (ties: smaller id) and their number of distinct workout ids.
WITH w AS (SELECT DISTINCT athlete, workout_id, start_ts, sport FROM hr_workouts),
r AS (SELECT *, row_number() OVER (PARTITION BY athlete ORDER BY start_ts DESC, workout_id) AS rn,
             count(*) OVER (PARTITION BY athlete) AS workouts FROM w)
SELECT athlete, workout_id, start_ts, sport, workouts FROM r WHERE rn = 1
