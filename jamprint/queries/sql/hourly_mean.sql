SELECT id, hour_mx, count(*) AS readings, avg(linear_number) AS traffic_mean, Coordx, Coordy
FROM lines
WHERE hour_mx IS NOT NULL
GROUP BY ALL
