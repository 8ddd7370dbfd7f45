-- Maximal runs of missing seconds from 0 to each workout's last second.
WITH d AS (SELECT DISTINCT athlete, workout_id, elapsed_s FROM hr_samples WHERE elapsed_s >= 0),
p AS (SELECT *, coalesce(lag(elapsed_s) OVER (PARTITION BY athlete, workout_id ORDER BY elapsed_s), -1) AS prev FROM d)
SELECT athlete, workout_id, (prev + 1)::INTEGER AS gap_start_s, (elapsed_s - 1)::INTEGER AS gap_end_s,
       (elapsed_s - prev - 1)::INTEGER AS seconds
FROM p WHERE elapsed_s - prev > 1
