SELECT id, cluster_id,
       CASE cluster_id WHEN 0 THEN '#ff7f0e' WHEN 1 THEN '#d62728' WHEN 2 THEN '#2ca02c'
                       WHEN 3 THEN '#1f77b4' ELSE '#000000' END AS color
FROM nearest
