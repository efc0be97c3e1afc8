SELECT count(DISTINCT cluster_id) AS clusters FROM nearest
