-- Dates of the stored tables that hold a second or a summary more than once, with the rows left after a repair.
WITH kept_samples AS (
  SELECT workout_date FROM hr_samples
  QUALIFY row_number() OVER (
    PARTITION BY athlete, workout_id, elapsed_s
    ORDER BY hr_bpm NULLS LAST, source_file NULLS LAST, workout_date NULLS LAST) = 1),
kept_workouts AS (
  SELECT workout_date FROM hr_workouts
  QUALIFY row_number() OVER (PARTITION BY athlete, workout_id ORDER BY source_file, workout_date) = 1),
rows_held AS (
  SELECT 'hr_samples' AS table_name, workout_date, 1 AS before, 0 AS after FROM hr_samples
  UNION ALL SELECT 'hr_samples', workout_date, 0, 1 FROM kept_samples
  UNION ALL SELECT 'hr_workouts', workout_date, 1, 0 FROM hr_workouts
  UNION ALL SELECT 'hr_workouts', workout_date, 0, 1 FROM kept_workouts)
SELECT table_name, workout_date, sum(before)::BIGINT AS rows_before, sum(after)::BIGINT AS rows_after
FROM rows_held GROUP BY ALL HAVING rows_before > rows_after
