SELECT cluster_id,
       count(*) AS locations,
       avg(coalesce(nullif(COLUMNS('traffic_'), 'nan'::DOUBLE), 0))
FROM gold JOIN nearest ON gold.id IS NOT DISTINCT FROM nearest.id
GROUP BY cluster_id
