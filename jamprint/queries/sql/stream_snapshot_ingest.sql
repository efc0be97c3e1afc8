SELECT file_path, id, COLUMNS('color|traffic'), Coordx, Coordy, datatime_ts, year_partition
FROM lines
