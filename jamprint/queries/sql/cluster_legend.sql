WITH ranked AS (
    SELECT cluster_id,
           count(*) // 9 AS locations,
           avg(filled) AS mean_level,
           (row_number() OVER (ORDER BY round(mean_level, 9), cluster_id))::INT AS level_rank,
           count(*) OVER () = 4 AS is_named
    FROM cluster_cells
    GROUP BY cluster_id
)
SELECT * EXCLUDE (is_named),
       if(is_named, ['very low', 'medium-low', 'medium-high', 'high'][level_rank],
          'level ' || level_rank) AS label,
       if(is_named, ['#2ca02c', '#1f77b4', '#ff7f0e', '#d62728'][level_rank], '#000000') AS color
FROM ranked
