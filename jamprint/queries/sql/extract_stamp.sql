SELECT file_path, datatime FROM snapshot_files JOIN paths USING (file_path)
