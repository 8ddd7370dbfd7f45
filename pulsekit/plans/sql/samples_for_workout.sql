-- All stored rows of the studio account's smallest workout id.
SELECT athlete, workout_id, elapsed_s, hr_bpm, sample_rate FROM hr_samples
WHERE athlete = 'Studio Bike 07'
  AND workout_id = (SELECT min(workout_id) FROM hr_samples WHERE athlete = 'Studio Bike 07')
