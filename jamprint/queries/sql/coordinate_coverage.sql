SELECT cluster_id, count(*) AS locations, count(Coordx + Coordy) AS mappable
FROM nearest
GROUP BY ALL
