SELECT id,
       CASE WHEN count(points.id) = 0 THEN 'not_in_catalog'
            WHEN count(lines.id) = 0 THEN 'no_readings'
            WHEN count(points.Coordx + points.Coordy) = 0 THEN 'no_coordinates' END AS problem,
       count(lines.id) AS readings,
       max(datatime_ts) AS last_capture
FROM lines FULL JOIN points USING (id)
WHERE id IS NOT NULL
GROUP BY id
HAVING problem IS NOT NULL
