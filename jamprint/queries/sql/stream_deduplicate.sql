SELECT DISTINCT id, datatime_ts, COLUMNS('color|traffic')
FROM lines
WHERE id IS NOT NULL AND datatime_ts IS NOT NULL
