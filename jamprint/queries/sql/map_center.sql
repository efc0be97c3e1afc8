SELECT count(*) AS locations,
       count(DISTINCT cluster_id) AS clusters,
       count(Coordx + Coordy) AS mappable,
       100 * mappable / nullif(locations, 0) AS mappable_pct,
       avg(Coordx) FILTER (Coordy IS NOT NULL) AS center_x,
       avg(Coordy) FILTER (Coordx IS NOT NULL) AS center_y
FROM nearest
