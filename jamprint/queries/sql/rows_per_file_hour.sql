SELECT stamp_hour,
       count(*) AS files,
       coalesce(sum(line_count), 0)::BIGINT AS data_rows,
       count(*) - count(line_count) AS files_without_rows
FROM csv_files
LEFT JOIN (SELECT file_path, count(*) AS line_count FROM snapshot_rows GROUP BY ALL)
    USING (file_path)
WHERE datatime != ''
GROUP BY ALL
