-- First five rows in time order of the studio account's smallest workout id.
WITH s AS (
  SELECT elapsed_s, hr_bpm FROM hr_samples
  WHERE athlete = 'Studio Bike 07'
    AND workout_id = (SELECT min(workout_id) FROM hr_samples WHERE athlete = 'Studio Bike 07'))
SELECT row_number() OVER (ORDER BY elapsed_s, hr_bpm NULLS FIRST)::INTEGER AS rank, elapsed_s, hr_bpm
FROM s ORDER BY elapsed_s, hr_bpm NULLS FIRST LIMIT 5
