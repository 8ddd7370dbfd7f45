-- Fitness and fatigue as weighted sums over all earlier days: a load counts (1 - 1/n)^age / n.
WITH second AS (
    SELECT athlete, workout_id, elapsed_s, min(hr_bpm) AS hr FROM hr_samples GROUP BY ALL
), workout AS (
    SELECT athlete, workout_id, min(workout_date) AS day FROM hr_samples GROUP BY ALL
), zoned AS (
    SELECT w.athlete, w.day,
           CASE WHEN s.hr IS NOT NULL THEN coalesce(
               (SELECT min(z.zone) FROM hr_zones z WHERE s.hr < z.upper_bpm),
               (SELECT max(zone) FROM hr_zones)) END AS zone
    FROM workout w JOIN second s USING (athlete, workout_id)
), loads AS (
    SELECT athlete, day, coalesce(sum(zone), 0) / 60.0 AS load FROM zoned GROUP BY ALL
), days AS (
    SELECT athlete, CAST(unnest(generate_series(CAST(min(day) AS TIMESTAMP),
           CAST((SELECT max(workout_date) FROM hr_samples) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
    FROM loads GROUP BY athlete
), trend AS (
    SELECT d.athlete, d.day,
           coalesce(sum(CASE WHEN l.day = d.day THEN l.load END), 0) AS load,
           sum(l.load * pow(41 / 42.0, d.day - l.day)) / 42 AS fitness,
           sum(l.load * pow(6 / 7.0, d.day - l.day)) / 7 AS fatigue
    FROM days d JOIN loads l ON l.athlete = d.athlete AND l.day <= d.day
    GROUP BY ALL
)
SELECT athlete, day, CAST(load AS DOUBLE) AS load, fitness, fatigue, fitness - fatigue AS form FROM trend
