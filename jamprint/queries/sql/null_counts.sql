SELECT count(*) - count(COLUMNS(* EXCLUDE (file_path, arrived_at))) FROM snapshot_rows
