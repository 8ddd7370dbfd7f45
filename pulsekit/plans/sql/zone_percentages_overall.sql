-- Share of all non-null readings per zone.
WITH c AS (
  SELECT coalesce((SELECT min(z.zone) FROM hr_zones z WHERE z.upper_bpm > s.hr_bpm),
                  (SELECT max(zone) FROM hr_zones)) AS zone
  FROM hr_samples s WHERE s.hr_bpm IS NOT NULL),
n AS (SELECT zone, count(*) AS cnt FROM c GROUP BY zone)
SELECT zone, round_even(10000 * cnt::DOUBLE / sum(cnt) OVER (), 0) / 100 AS percentage FROM n
