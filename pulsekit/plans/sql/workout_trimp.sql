-- Banister training impulse per workout over distinct seconds (smallest repeated reading),
-- heart-rate reserve clamped to [0, 1]; null without a summary whose hr_max exceeds hr_sit.
WITH p AS (
  SELECT athlete, workout_id, hr_max, hr_sit FROM (
    SELECT athlete, workout_id, hr_max, hr_sit,
           row_number() OVER (PARTITION BY athlete, workout_id
                              ORDER BY source_file, hr_max NULLS FIRST, hr_sit NULLS FIRST) AS rn
    FROM hr_workouts)
  WHERE rn = 1 AND hr_max > hr_sit),
sec AS (
  SELECT athlete, workout_id, elapsed_s, min(hr_bpm) AS hr_bpm
  FROM hr_samples WHERE hr_bpm IS NOT NULL GROUP BY ALL),
r AS (
  SELECT sec.athlete, sec.workout_id, p.hr_max,
         least(greatest((sec.hr_bpm - p.hr_sit)::DOUBLE / (p.hr_max - p.hr_sit)::DOUBLE, 0.0), 1.0) AS rr
  FROM sec LEFT JOIN p USING (athlete, workout_id))
SELECT athlete, workout_id, count(*) AS seconds,
       CASE WHEN count(hr_max) > 0 THEN sum(1 / 60.0 * rr * 0.64 * exp(1.92 * rr)) END AS trimp
FROM r GROUP BY athlete, workout_id
