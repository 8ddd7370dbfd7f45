WITH reading AS (
    SELECT athlete, workout_id, elapsed_s, min(hr_bpm) AS hr
    FROM hr_samples WHERE hr_bpm BETWEEN 1 AND 250 GROUP BY ALL
), pair AS (
    SELECT *, lead(elapsed_s) OVER w AS next_s, lead(hr) OVER w AS next_hr
    FROM reading WINDOW w AS (PARTITION BY athlete, workout_id ORDER BY elapsed_s)
), bridged AS (
    SELECT *, unnest(generate_series(1, next_s - elapsed_s - 1)) AS k FROM pair WHERE next_s - elapsed_s - 1 BETWEEN 1 AND 10
)
SELECT athlete, workout_id, elapsed_s, CAST(hr AS DOUBLE) AS hr_bpm, true AS measured FROM reading
UNION ALL
SELECT athlete, workout_id, CAST(elapsed_s + k AS INT), hr + (next_hr - hr) * CAST(k AS DOUBLE) / (next_s - elapsed_s), false
FROM bridged
