SELECT file_path, size_bytes FROM csv_files WHERE datatime != ''
