WITH hourly AS (
    SELECT id, date_trunc('hour', datatime_ts) AS hour_start, avg(weight) AS hour_mean
    FROM usable
    GROUP BY ALL
)
SELECT own.*,
       avg(other.hour_mean) FILTER (age < 24) AS rolling_mean,
       (count(*) FILTER (age < 24))::INT AS rolling_hours,
       max(other.hour_mean) FILTER (age = 24) AS day_before_mean
FROM hourly AS own
JOIN (SELECT *, unnest(range(25)) AS age FROM hourly) AS other
    ON own.id = other.id AND own.hour_start = other.hour_start + to_hours(age)
GROUP BY ALL
