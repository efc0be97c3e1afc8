-- The hours that get a forecast.
WITH hourly AS (
    SELECT id, date_trunc('hour', datatime_ts) AS hour_start, avg(weight) AS mean
    FROM usable
    GROUP BY ALL
)
SELECT b.id, b.hour_start, a.mean AS previous_mean, b.mean AS actual_mean
FROM hourly AS a JOIN hourly AS b
    ON a.id = b.id AND b.hour_start = a.hour_start + INTERVAL 1 HOUR
WHERE year(b.hour_start) >= 2025
