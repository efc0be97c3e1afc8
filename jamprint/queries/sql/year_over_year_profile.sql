SELECT id,
       hour_mx,
       count(*) FILTER (year_partition = 2024) AS readings_2024,
       count(*) FILTER (year_partition = 2025) AS readings_2025,
       avg(weight) FILTER (year_partition = 2024) AS mean_2024,
       avg(weight) FILTER (year_partition = 2025) AS mean_2025,
       mean_2025 / nullif(mean_2024, 0) AS ratio
FROM profile_readings
WHERE year_partition IN (2024, 2025)
GROUP BY id, hour_mx
