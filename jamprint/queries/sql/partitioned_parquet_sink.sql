SELECT id, COLUMNS('color|traffic'), Coordx, Coordy, datatime, year_partition FROM lines
