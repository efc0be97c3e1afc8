SELECT gold.* EXCLUDE (Coordx, Coordy), cluster_id
FROM gold JOIN nearest ON gold.id IS NOT DISTINCT FROM nearest.id
