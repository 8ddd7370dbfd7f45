-- Runs of consecutive present seconds whose every row lacks a reading.
WITH m AS (SELECT athlete, workout_id, elapsed_s FROM hr_samples GROUP BY ALL HAVING count(hr_bpm) = 0),
g AS (SELECT *, elapsed_s - row_number() OVER (PARTITION BY athlete, workout_id ORDER BY elapsed_s) AS island FROM m)
SELECT athlete, workout_id, min(elapsed_s) AS run_start_s, max(elapsed_s) AS run_end_s, count(*)::INTEGER AS seconds
FROM g GROUP BY athlete, workout_id, island
