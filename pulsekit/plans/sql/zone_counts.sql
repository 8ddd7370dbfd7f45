-- Readings per stored workout and zone.
WITH c AS (
  SELECT s.athlete, s.workout_id,
         coalesce((SELECT min(z.zone) FROM hr_zones z WHERE z.upper_bpm > s.hr_bpm),
                  (SELECT max(zone) FROM hr_zones)) AS zone
  FROM hr_samples s WHERE s.hr_bpm IS NOT NULL)
SELECT athlete, workout_id, zone, count(*) AS samples FROM c GROUP BY ALL
