SELECT DISTINCT * FROM snapshot_rows
