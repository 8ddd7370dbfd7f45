-- Each non-null reading with the lowest-labelled zone whose upper bound is above it;
-- readings at or above the last bound stay in the top zone.
SELECT s.athlete, s.workout_id, s.elapsed_s, s.hr_bpm,
       coalesce((SELECT min(z.zone) FROM hr_zones z WHERE z.upper_bpm > s.hr_bpm),
                (SELECT max(zone) FROM hr_zones)) AS zone
FROM hr_samples s
WHERE s.hr_bpm IS NOT NULL
