-- Stored seconds held by two or more rows; a null reading counts as one value.
SELECT athlete, workout_id, elapsed_s, count(*) AS copies,
       count(DISTINCT hr_bpm) + max(CASE WHEN hr_bpm IS NULL THEN 1 ELSE 0 END) AS distinct_values
FROM hr_samples GROUP BY ALL HAVING count(*) >= 2
