-- One-row health check of the stored tables.
SELECT
  (SELECT count(*) FROM hr_workouts) AS workout_rows,
  (SELECT count(*) FROM hr_samples) AS sample_rows,
  (SELECT count(*) FROM (SELECT DISTINCT athlete, workout_id FROM hr_workouts)) AS workouts,
  (SELECT count(*) FROM hr_samples) - (SELECT count(*) FROM (SELECT DISTINCT athlete, workout_id, elapsed_s FROM hr_samples)) AS repeated_sample_rows,
  (SELECT count(*) FROM (SELECT DISTINCT athlete, workout_id FROM hr_samples s
     WHERE NOT EXISTS (SELECT 1 FROM hr_workouts w WHERE w.athlete = s.athlete AND w.workout_id = s.workout_id))) AS orphan_workouts,
  (SELECT count(*) FROM (SELECT DISTINCT athlete, workout_id FROM hr_workouts w
     WHERE NOT EXISTS (SELECT 1 FROM hr_samples s WHERE s.athlete = w.athlete AND s.workout_id = w.workout_id))) AS empty_workouts,
  (SELECT count(*) FROM hr_samples WHERE hr_bpm IS NULL) AS null_hr
