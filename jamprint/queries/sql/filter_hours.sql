SELECT id, datatime_ts, hour_mx FROM profile_lines
