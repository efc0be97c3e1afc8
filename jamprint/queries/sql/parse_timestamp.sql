SELECT file_path, datatime, datatime_ts FROM snapshot_files JOIN paths USING (file_path)
