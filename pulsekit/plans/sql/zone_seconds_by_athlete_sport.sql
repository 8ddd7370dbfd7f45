-- Distinct seconds with a reading per athlete, sport and zone; the smallest repeat decides.
WITH w AS (SELECT DISTINCT athlete, workout_id, sport FROM hr_workouts),
sec AS (SELECT athlete, workout_id, elapsed_s, min(hr_bpm) AS hr_bpm
        FROM hr_samples WHERE hr_bpm IS NOT NULL GROUP BY ALL),
c AS (
  SELECT sec.athlete, w.sport,
         coalesce((SELECT min(z.zone) FROM hr_zones z WHERE z.upper_bpm > sec.hr_bpm),
                  (SELECT max(zone) FROM hr_zones)) AS zone
  FROM sec JOIN w USING (athlete, workout_id))
SELECT athlete, sport, zone, count(*) AS seconds FROM c GROUP BY ALL
