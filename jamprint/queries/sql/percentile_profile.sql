SELECT id, hour_mx, count(*) AS readings,
       quantile_cont(weight, 0.5) AS median_weight, quantile_cont(weight, 0.9) AS p90_weight
FROM profile_readings
GROUP BY ALL
