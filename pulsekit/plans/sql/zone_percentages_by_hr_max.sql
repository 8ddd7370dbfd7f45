-- Share of each workout's readings per band of percent of its own hr_max (first-loaded summary row).
WITH p AS (
  SELECT athlete, workout_id, hr_max FROM (
    SELECT athlete, workout_id, hr_max,
           row_number() OVER (PARTITION BY athlete, workout_id
                              ORDER BY source_file, hr_max NULLS FIRST, hr_sit NULLS FIRST) AS rn
    FROM hr_workouts)
  WHERE rn = 1 AND hr_max > 0),
z AS (
  SELECT s.athlete, s.workout_id,
         CASE WHEN s.hr_bpm::BIGINT * 100 >= p.hr_max::BIGINT * 90 THEN 5
              WHEN s.hr_bpm::BIGINT * 100 >= p.hr_max::BIGINT * 80 THEN 4
              WHEN s.hr_bpm::BIGINT * 100 >= p.hr_max::BIGINT * 70 THEN 3
              WHEN s.hr_bpm::BIGINT * 100 >= p.hr_max::BIGINT * 60 THEN 2
              WHEN s.hr_bpm::BIGINT * 100 >= p.hr_max::BIGINT * 50 THEN 1
              ELSE 0 END AS zone
  FROM hr_samples s JOIN p USING (athlete, workout_id)
  WHERE s.hr_bpm IS NOT NULL),
n AS (SELECT athlete, workout_id, zone, count(*) AS cnt FROM z GROUP BY ALL)
SELECT athlete, workout_id, zone,
       round_even(10000 * cnt::DOUBLE / sum(cnt) OVER (PARTITION BY athlete, workout_id), 0) / 100 AS percentage
FROM n
