SELECT district, cluster_id, count(*) AS locations,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY district) AS share_pct
FROM homes JOIN nearest USING (id)
GROUP BY district, cluster_id
