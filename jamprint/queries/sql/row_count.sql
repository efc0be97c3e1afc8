SELECT 1 AS stage_no, 'raw' AS stage, count(*) AS row_count FROM snapshot_rows
UNION ALL
SELECT 2, 'usable', count(*) FROM usable
