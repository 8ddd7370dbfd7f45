-- Share of each group's non-null readings per zone, two decimals, ties to even.
WITH c AS (
  SELECT athlete,
         coalesce((SELECT min(z.zone) FROM hr_zones z WHERE z.upper_bpm > s.hr_bpm),
                  (SELECT max(zone) FROM hr_zones)) AS zone
  FROM hr_samples s WHERE s.hr_bpm IS NOT NULL),
n AS (SELECT athlete, zone, count(*) AS cnt FROM c GROUP BY ALL)
SELECT athlete, zone,
       round_even(10000 * cnt::DOUBLE / sum(cnt) OVER (PARTITION BY athlete), 0) / 100 AS percentage
FROM n
