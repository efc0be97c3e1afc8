SELECT year_partition,
       count(*) AS row_count,
       count(DISTINCT id) AS locations,
       count(DISTINCT datatime_ts) AS captures,
       count(Coordx + Coordy) AS located_rows,
       min(datatime_ts) AS first_capture,
       max(datatime_ts) AS last_capture
FROM lines
GROUP BY ALL
