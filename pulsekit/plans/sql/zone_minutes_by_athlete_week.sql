-- Minutes per athlete, ISO week (its Monday) and zone over distinct seconds with a reading.
WITH sec AS (
  SELECT athlete, workout_id, elapsed_s, min(workout_date) AS workout_date, min(hr_bpm) AS hr_bpm
  FROM hr_samples WHERE hr_bpm IS NOT NULL GROUP BY athlete, workout_id, elapsed_s),
c AS (
  SELECT athlete, date_trunc('week', workout_date)::DATE AS week,
         coalesce((SELECT min(z.zone) FROM hr_zones z WHERE z.upper_bpm > sec.hr_bpm),
                  (SELECT max(zone) FROM hr_zones)) AS zone
  FROM sec)
SELECT athlete, week, zone, count(*) / 60.0 AS minutes FROM c GROUP BY ALL
