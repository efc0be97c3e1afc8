WITH days AS (
    SELECT id, local_date, cluster_id, round(sum((mean - drawn) ** 2), 9) AS squared
    FROM (SELECT id, local_date, hour_mx, avg(weight) AS mean FROM usable GROUP BY ALL)
    JOIN pattern_cells USING (hour_mx)
    GROUP BY id, local_date, cluster_id
    HAVING count(*) = 9
    QUALIFY row_number() OVER (PARTITION BY id, local_date ORDER BY squared, cluster_id) = 1
)
SELECT id, cluster_id, count(*) AS local_days,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY id) AS share_pct
FROM days
GROUP BY id, cluster_id
