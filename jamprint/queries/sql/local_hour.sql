SELECT file_path, local_date, hour_mx FROM snapshot_files JOIN paths USING (file_path)
