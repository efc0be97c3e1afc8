SELECT floor((Coordx + 180) / 360 * 16384)::INT AS tile_x,
       floor((1 - asinh(tan(radians(Coordy))) / pi()) / 2 * 16384)::INT AS tile_y,
       hour_mx,
       count(*) AS locations,
       sum(own_readings)::BIGINT AS readings,
       avg(own_mean) AS traffic_mean
FROM (
    SELECT id, Coordx, Coordy, hour_mx, count(*) AS own_readings, avg(weight) AS own_mean
    FROM usable
    WHERE abs(Coordx) < 180 AND abs(Coordy) < 85
    GROUP BY ALL
)
GROUP BY ALL
