-- Closed-open zone intervals; the first starts five below the lowest stored reading.
SELECT zone,
       coalesce(lag(upper_bpm) OVER (ORDER BY zone), (SELECT min(hr_bpm) - 5 FROM hr_samples)) AS lower_bpm,
       upper_bpm
FROM hr_zones
