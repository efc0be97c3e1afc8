SELECT id, datatime_ts, hour_mx, weight, usual_mean
FROM usable
JOIN (
    SELECT id, hour_mx, avg(weight) AS usual_mean
    FROM usable
    WHERE year_partition < 2025
    GROUP BY ALL
) USING (id, hour_mx)
WHERE year_partition >= 2025 AND weight - usual_mean > 0.3
