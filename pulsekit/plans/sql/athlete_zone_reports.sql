WITH c AS (
  SELECT athlete, workout_id,
         coalesce((SELECT min(z.zone) FROM hr_zones z WHERE z.upper_bpm > s.hr_bpm),
                  (SELECT max(zone) FROM hr_zones)) AS zone
  FROM hr_samples s WHERE s.hr_bpm IS NOT NULL),
n AS (SELECT athlete, workout_id, zone, count(*) AS cnt FROM c GROUP BY ALL),
d AS (SELECT athlete, workout_id, min(workout_date) AS workout_date FROM hr_samples GROUP BY ALL)
SELECT athlete, row_number() OVER (PARTITION BY athlete ORDER BY workout_date, workout_id, zone) AS line,
       workout_date, workout_id, zone,
       round_even(10000 * cnt::DOUBLE / sum(cnt) OVER (PARTITION BY athlete, workout_id), 0) / 100 AS percentage
FROM n JOIN d USING (athlete, workout_id)
