WITH RECURSIVE compared AS (
    SELECT id, radians(Coordx) AS x, radians(Coordy) AS y, date_trunc('hour', datatime_ts) AS hour,
           weight - avg(weight) OVER (PARTITION BY id, hour_mx) AS above
    FROM usable
    WHERE abs(Coordx) < 180 AND abs(Coordy) < 85
),
jammed AS MATERIALIZED (
    SELECT id, x, y, hour, avg(above) AS excess, row_number() OVER (ORDER BY hour, id) AS cell
    FROM compared
    GROUP BY id, x, y, hour
    HAVING round(excess, 9) > 0.25
),
links AS MATERIALIZED (
    SELECT a.cell, b.cell AS other
    FROM jammed AS a
    JOIN jammed AS b ON b.hour BETWEEN a.hour - INTERVAL 1 HOUR AND a.hour + INTERVAL 1 HOUR
    WHERE 2 * 6371000 * asin(sqrt(
        sin((b.y - a.y) / 2) ** 2 + cos(a.y) * cos(b.y) * sin((b.x - a.x) / 2) ** 2
    )) <= 250
),
reached AS (
    SELECT cell AS origin, cell FROM jammed
    UNION
    SELECT origin, other FROM reached JOIN links USING (cell) WHERE origin < other
)
SELECT min(hour) AS first_hour, arg_min(id, cell) AS first_id, max(hour) AS last_hour,
       count(DISTINCT id) AS locations, count(*) AS cells, max(excess) AS peak_excess
FROM jammed JOIN (SELECT cell, min(origin) AS incident FROM reached GROUP BY cell) USING (cell)
GROUP BY incident
HAVING locations > 1
