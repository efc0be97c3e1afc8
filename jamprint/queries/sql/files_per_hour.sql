SELECT stamp_hour, count(*) AS files, min(file_name) AS example_file
FROM csv_files
WHERE datatime != ''
GROUP BY ALL
