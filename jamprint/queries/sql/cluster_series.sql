SELECT cluster_id, hour_mx, feature, avg(filled) AS traffic_mean,
       'Cluster ' || cluster_id AS series_label
FROM cluster_cells
GROUP BY ALL
