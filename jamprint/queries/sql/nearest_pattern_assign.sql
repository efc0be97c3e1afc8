SELECT id, Coordx, Coordy, cluster_id, sqrt(squared) AS distance FROM nearest
