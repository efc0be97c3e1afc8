WITH captured AS (SELECT id, datatime_ts, max(weight) AS weight FROM usable GROUP BY ALL),
runs AS (
    SELECT *,
           row_number() OVER (PARTITION BY id ORDER BY datatime_ts)
               - row_number() OVER (PARTITION BY id, weight ORDER BY datatime_ts) AS run
    FROM captured
)
SELECT id, min(datatime_ts) AS first_capture, max(datatime_ts) AS last_capture,
       count(*) AS captures, weight
FROM runs
WHERE weight NOT IN (0, 0.25)
GROUP BY id, weight, run
HAVING captures >= 6
