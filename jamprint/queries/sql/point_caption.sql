SELECT id, 'id: ' || id || ', Cluster: ' || cluster_id AS caption FROM nearest
