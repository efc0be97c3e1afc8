WITH own AS (
    SELECT id, radians(Coordx) AS x, radians(Coordy) AS y, avg(weight) AS traffic_mean
    FROM usable
    WHERE abs(Coordx) < 180 AND abs(Coordy) < 85
    GROUP BY ALL
),
pairs AS (
    SELECT a.id, b.traffic_mean AS other_mean
    FROM own AS a JOIN own AS b ON b.y BETWEEN a.y - 0.0001 AND a.y + 0.0001
    WHERE a.id != b.id AND 2 * 6371000 * asin(sqrt(
        sin((b.y - a.y) / 2) ** 2 + cos(a.y) * cos(b.y) * sin((b.x - a.x) / 2) ** 2
    )) <= 500
)
SELECT id, traffic_mean, count(other_mean) AS neighbors, avg(other_mean) AS neighbor_mean
FROM own LEFT JOIN pairs USING (id)
GROUP BY ALL
