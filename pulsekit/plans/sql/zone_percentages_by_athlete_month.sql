-- Monthly shares per athlete; month is the first day of the workout date's month.
WITH c AS (
  SELECT athlete, date_trunc('month', workout_date)::DATE AS month,
         coalesce((SELECT min(z.zone) FROM hr_zones z WHERE z.upper_bpm > s.hr_bpm),
                  (SELECT max(zone) FROM hr_zones)) AS zone
  FROM hr_samples s WHERE s.hr_bpm IS NOT NULL),
n AS (SELECT athlete, month, zone, count(*) AS cnt FROM c GROUP BY ALL)
SELECT athlete, month, zone,
       round_even(10000 * cnt::DOUBLE / sum(cnt) OVER (PARTITION BY athlete, month), 0) / 100 AS percentage
FROM n
