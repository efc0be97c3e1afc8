SELECT id, hour_mx, count(*) AS readings, avg(linear_number) AS traffic_mean
FROM lines
WHERE hour_mx IS NOT NULL
GROUP BY ALL
ORDER BY id NULLS FIRST, hour_mx
LIMIT 10
