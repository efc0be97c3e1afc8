SELECT file_path, id, Coordx, Coordy FROM lines
