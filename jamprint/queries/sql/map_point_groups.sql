SELECT zoom,
       min(id) AS first_id,
       floor((x + 180) / 360 * 2 ** zoom)::INT AS tile_x,
       floor((1 - asinh(tan(radians(y))) / pi()) / 2 * 2 ** zoom)::INT AS tile_y,
       count(*) AS locations,
       avg(x) AS Coordx,
       avg(y) AS Coordy
FROM (SELECT id, Coordx AS x, Coordy AS y, unnest([12, 13, 14]) AS zoom FROM gold)
WHERE abs(x) < 180 AND abs(y) < 85
GROUP BY zoom, tile_x, tile_y, if(zoom = 14, id, 0)
