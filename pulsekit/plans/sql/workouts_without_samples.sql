-- Stored summaries without any stored sample.
SELECT athlete, workout_id, min(source_file) AS source_file, arg_min(start_ts, source_file) AS start_ts
FROM hr_workouts w
WHERE NOT EXISTS (SELECT 1 FROM hr_samples s WHERE s.athlete = w.athlete AND s.workout_id = w.workout_id)
GROUP BY ALL
