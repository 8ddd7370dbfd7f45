-- Workouts with stored samples and no stored summary.
SELECT athlete, workout_id, count(*) AS samples FROM hr_samples s
WHERE NOT EXISTS (SELECT 1 FROM hr_workouts w WHERE w.athlete = s.athlete AND w.workout_id = s.workout_id)
GROUP BY ALL
