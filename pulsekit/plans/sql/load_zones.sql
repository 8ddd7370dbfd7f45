-- The zone thresholds in label order.
SELECT zone, upper_bpm FROM hr_zones ORDER BY zone
