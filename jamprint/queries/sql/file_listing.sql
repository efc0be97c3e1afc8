SELECT file_path, file_name, size_bytes, datatime, stamp_hour, datatime_ts FROM csv_files
