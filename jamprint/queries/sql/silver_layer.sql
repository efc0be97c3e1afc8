SELECT id, COLUMNS('color|traffic'), Coordx, Coordy, datatime, datatime_ts,
       strftime(datatime_ts, '%Y-%m-%dT%H:%M:%S') AS datatime_iso, year_partition
FROM lines
