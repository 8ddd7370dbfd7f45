-- Per-workout shares where a missing reading counts in the top zone and in the total.
WITH c AS (
  SELECT athlete, workout_id,
         CASE WHEN hr_bpm IS NULL THEN (SELECT max(zone) FROM hr_zones)
              ELSE coalesce((SELECT min(z.zone) FROM hr_zones z WHERE z.upper_bpm > s.hr_bpm),
                            (SELECT max(zone) FROM hr_zones)) END AS zone
  FROM hr_samples s),
n AS (SELECT athlete, workout_id, zone, count(*) AS cnt FROM c GROUP BY ALL)
SELECT athlete, workout_id, zone,
       round_even(10000 * cnt::DOUBLE / sum(cnt) OVER (PARTITION BY athlete, workout_id), 0) / 100 AS percentage
FROM n
