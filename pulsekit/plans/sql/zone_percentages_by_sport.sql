-- Shares per sport; a sample takes its workout's sport, repeated workout rows count once.
WITH w AS (SELECT DISTINCT athlete, workout_id, sport FROM hr_workouts),
c AS (
  SELECT w.sport,
         coalesce((SELECT min(z.zone) FROM hr_zones z WHERE z.upper_bpm > s.hr_bpm),
                  (SELECT max(zone) FROM hr_zones)) AS zone
  FROM hr_samples s JOIN w USING (athlete, workout_id) WHERE s.hr_bpm IS NOT NULL),
n AS (SELECT sport, zone, count(*) AS cnt FROM c GROUP BY ALL)
SELECT sport, zone,
       round_even(10000 * cnt::DOUBLE / sum(cnt) OVER (PARTITION BY sport), 0) / 100 AS percentage
FROM n
