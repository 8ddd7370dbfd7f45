-- One row per stored second: a reading before none, then the smallest reading, then the smallest file,
-- then the smallest value of each other column from left to right.
SELECT * FROM hr_samples
QUALIFY row_number() OVER (
  PARTITION BY athlete, workout_id, elapsed_s
  ORDER BY hr_bpm NULLS LAST, source_file NULLS LAST, workout_date NULLS LAST, sample_rate NULLS LAST,
    speed_kmh NULLS LAST, pace NULLS LAST, cadence NULLS LAST, altitude_m NULLS LAST, stride_m NULLS LAST,
    distance_m NULLS LAST, temperature_c NULLS LAST, power_w NULLS LAST) = 1
