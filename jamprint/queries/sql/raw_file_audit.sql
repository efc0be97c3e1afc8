SELECT stamp_hour, count(file_path) AS files, min(file_name) AS example_file,
       files = 0 AS is_missing
FROM (SELECT range::INT AS stamp_hour FROM range(24))
FULL JOIN (FROM csv_files WHERE datatime != '') USING (stamp_hour)
GROUP BY stamp_hour
