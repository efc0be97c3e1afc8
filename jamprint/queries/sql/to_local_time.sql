SELECT file_path, datatime_ts, datatime_mx FROM snapshot_files JOIN paths USING (file_path)
