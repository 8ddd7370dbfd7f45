-- Workout ids held by two or more distinct athletes.
SELECT workout_id, count(DISTINCT athlete) AS athletes FROM hr_workouts
GROUP BY workout_id HAVING count(DISTINCT athlete) >= 2
