SELECT id,
       time_bucket(INTERVAL 2 HOURS, datatime_ts, TIMESTAMP '2000-01-01 01:00:00') AS window_start,
       count(*) AS readings, avg(weight) AS traffic_mean, max(weight) AS max_weight
FROM usable
WHERE arrived_at <= datatime_ts + INTERVAL 24 HOURS
GROUP BY ALL
