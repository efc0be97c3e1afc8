WITH offsets AS (
    SELECT *, filled - avg(filled) OVER (PARTITION BY cluster_id, feature) AS gap FROM cluster_cells
),
distances AS (
    SELECT cluster_id, id, sqrt(sum(gap ** 2)) AS distance, Coordx, Coordy FROM offsets GROUP BY ALL
)
SELECT cluster_id,
       (row_number() OVER (
           PARTITION BY cluster_id ORDER BY round(distance, 9) DESC, id NULLS FIRST
       ))::INT AS rank_no,
       id, distance, Coordx, Coordy
FROM distances
QUALIFY rank_no <= 10
