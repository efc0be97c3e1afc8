SELECT id, datatime, strftime(datatime_ts, '%Y-%m-%dT%H:%M:%S') AS datatime_iso FROM lines
