SELECT district,
       covered + INTERVAL 1 HOUR AS gap_start,
       lead(covered) OVER (PARTITION BY district ORDER BY covered) AS gap_end,
       date_diff('hour', gap_start, gap_end) AS missing_hours
FROM (
    SELECT DISTINCT district, date_trunc('hour', datatime_ts) AS covered
    FROM csv_files
    WHERE size_bytes > 0 AND datatime_ts IS NOT NULL
)
QUALIFY missing_hours > 0
