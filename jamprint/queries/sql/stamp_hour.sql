SELECT file_path, stamp_hour FROM csv_files
