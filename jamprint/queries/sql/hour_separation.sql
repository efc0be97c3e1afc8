SELECT hour_mx,
       min(cluster_mean) AS lowest_cluster_mean,
       max(cluster_mean) AS highest_cluster_mean,
       100 * var_pop(cluster_mean) / nullif(var_pop(filled), 0) AS explained_pct
FROM (
    SELECT *, avg(filled) OVER (PARTITION BY hour_mx, cluster_id) AS cluster_mean FROM cluster_cells
)
GROUP BY hour_mx
