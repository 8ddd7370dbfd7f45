-- Lowest reading per stored workout and the floor five below it.
SELECT athlete, workout_id, min(hr_bpm) AS min_hr_bpm, min(hr_bpm) - 5 AS floor_bpm
FROM hr_samples GROUP BY ALL
