SELECT id,
       datatime_ts,
       count(*) AS readings,
       count(DISTINCT file_path) AS files,
       count(DISTINCT weight) AS distinct_weights,
       min(weight) AS min_weight,
       max(weight) AS max_weight
FROM usable
GROUP BY ALL
HAVING distinct_weights > 1
