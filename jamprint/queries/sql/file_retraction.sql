WITH removed AS (
    SELECT id, count(*) FILTER (WHERE size_bytes IS NULL) AS removed_rows
    FROM lines LEFT JOIN snapshot_files USING (file_path)
    GROUP BY id
),
corrected AS (
    FROM (
        SELECT id, Coordx, Coordy, hour_mx, linear_number
        FROM profile_lines SEMI JOIN snapshot_files USING (file_path)
    )
    PIVOT (avg(linear_number) FOR hour_mx IN (
        7 AS traffic_07, 9 AS traffic_09, 11 AS traffic_11, 13 AS traffic_13, 15 AS traffic_15,
        17 AS traffic_17, 19 AS traffic_19, 21 AS traffic_21, 23 AS traffic_23
    ))
)
SELECT corrected.*, removed_rows
FROM corrected JOIN removed ON corrected.id IS NOT DISTINCT FROM removed.id
