SELECT id, datatime, datatime_ts FROM lines
