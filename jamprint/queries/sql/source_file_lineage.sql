SELECT file_path,
       size_bytes IS NOT NULL AS is_listed,
       size_bytes,
       count(lines.datatime) AS data_rows,
       count(id + weight + lines.year_partition) AS usable_rows,
       count(DISTINCT id) AS locations
FROM (SELECT file_path FROM snapshot_rows UNION SELECT file_path FROM csv_files)
LEFT JOIN snapshot_files USING (file_path)
LEFT JOIN lines USING (file_path)
GROUP BY ALL
