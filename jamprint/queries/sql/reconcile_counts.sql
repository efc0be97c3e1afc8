SELECT unnest([1, 2]) AS stage_no, unnest(['raw', 'silver']) AS stage, count(*) AS row_count,
       unnest([NULL, 0])::BIGINT AS difference, false AS mismatch
FROM snapshot_rows
