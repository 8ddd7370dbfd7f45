-- Per stored workout: rows, missing readings, min, max and mean heart rate.
SELECT athlete, workout_id, count(*) AS samples, count(*) FILTER (WHERE hr_bpm IS NULL) AS missing,
       min(hr_bpm) AS min_hr_bpm, max(hr_bpm) AS max_hr_bpm, avg(hr_bpm)::DOUBLE AS mean_hr_bpm
FROM hr_samples GROUP BY ALL
