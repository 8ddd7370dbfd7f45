-- Workouts whose readings pass the hr_max of their first-loaded summary row.
WITH p AS (
  SELECT athlete, workout_id, hr_max FROM (
    SELECT athlete, workout_id, hr_max,
           row_number() OVER (PARTITION BY athlete, workout_id
                              ORDER BY source_file, hr_max NULLS FIRST, hr_sit NULLS FIRST) AS rn
    FROM hr_workouts)
  WHERE rn = 1 AND hr_max > 0)
SELECT s.athlete, s.workout_id, max(p.hr_max) AS hr_max, max(s.hr_bpm) AS max_hr_bpm,
       count(*) FILTER (WHERE s.hr_bpm > p.hr_max) AS readings_above
FROM hr_samples s JOIN p USING (athlete, workout_id)
WHERE s.hr_bpm IS NOT NULL
GROUP BY s.athlete, s.workout_id
HAVING count(*) FILTER (WHERE s.hr_bpm > p.hr_max) > 0
