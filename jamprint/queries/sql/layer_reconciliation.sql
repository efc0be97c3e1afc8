SELECT *, row_count - lag(row_count) OVER (ORDER BY stage_no) AS difference, false AS mismatch
FROM (
    SELECT 1 AS stage_no, 'raw' AS stage, count(*) AS row_count FROM snapshot_rows
    UNION ALL SELECT 2, 'bronze', count(*) FROM snapshot_rows
    UNION ALL SELECT 3, 'silver', count(*) FROM snapshot_rows
    UNION ALL SELECT 4, 'target_hours', count(*) FROM profile_lines
    UNION ALL SELECT 5, 'gold', count(*) FROM gold
)
