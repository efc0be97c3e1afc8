SELECT DISTINCT ON (id, datatime_ts) id, datatime_ts, weight, file_path, arrived_at
FROM usable
ORDER BY arrived_at DESC, file_path DESC, weight DESC
