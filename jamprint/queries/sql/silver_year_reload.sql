SELECT year_partition,
       count(*) FILTER (is_timely) AS rows_before,
       count(*) AS rows_after,
       count(DISTINCT id) AS locations
FROM (SELECT *, coalesce(arrived_at <= datatime_ts + INTERVAL 1 HOUR, true) AS is_timely FROM lines)
WHERE is_timely OR year_partition = 2025
GROUP BY ALL
