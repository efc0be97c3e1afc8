SELECT district,
       arrived_at::DATE AS arrival_date,
       count(*) AS files,
       count(*) FILTER (size_bytes = 0) AS empty_files,
       count(*) - count(delay) AS undated_files,
       count(*) FILTER (delay > 3600) AS late_files,
       max(delay) AS max_delay_seconds
FROM (SELECT *, floor(epoch(arrived_at) - epoch(datatime_ts))::BIGINT AS delay FROM csv_files)
GROUP BY ALL
