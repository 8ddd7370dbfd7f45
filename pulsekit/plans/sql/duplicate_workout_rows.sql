-- Workout keys stored more than once, and whether all their rows are equal.
WITH v AS (SELECT *, count(*) AS n FROM hr_workouts GROUP BY ALL)
SELECT athlete, workout_id, sum(n)::BIGINT AS copies, count(*) = 1 AS identical
FROM v GROUP BY athlete, workout_id HAVING sum(n) >= 2
