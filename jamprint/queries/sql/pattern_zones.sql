WITH RECURSIVE placed AS (
    SELECT id, cluster_id, radians(Coordx) AS x, radians(Coordy) AS y
    FROM nearest
    WHERE abs(Coordx) < 180 AND abs(Coordy) < 85
),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM placed AS a JOIN placed AS b ON b.y BETWEEN a.y - 0.00005 AND a.y + 0.00005
    WHERE a.cluster_id = b.cluster_id AND 2 * 6371000 * asin(sqrt(
        sin((b.y - a.y) / 2) ** 2 + cos(a.y) * cos(b.y) * sin((b.x - a.x) / 2) ** 2
    )) <= 250
),
reached AS (
    SELECT id AS origin, id FROM placed
    UNION
    SELECT origin, other FROM reached JOIN links USING (id) WHERE origin < other
)
SELECT id, cluster_id, min(origin) AS zone_id, count(*) OVER (PARTITION BY zone_id) AS zone_size
FROM placed JOIN reached USING (id)
GROUP BY id, cluster_id
