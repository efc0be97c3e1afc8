WITH placed AS (
    SELECT *,
           radians(median(floor(Coordx * 100)) OVER (PARTITION BY district) / 100) AS middle_x,
           radians(median(floor(Coordy * 100)) OVER (PARTITION BY district) / 100) AS middle_y
    FROM homes JOIN points USING (id)
    WHERE Coordx + Coordy IS NOT NULL
),
measured AS (
    SELECT *, [
        2 * 6371000 * asin(sqrt(
            sin((middle_y - radians(p[2])) / 2) ** 2
            + cos(middle_y) * cos(radians(p[2])) * sin((middle_x - radians(p[1])) / 2) ** 2
        ))
        FOR p IN [[Coordx, Coordy], [Coordy, Coordx]]
    ] AS metres
    FROM placed
)
SELECT id, district, Coordx, Coordy, metres[1] AS distance_m,
       if(Coordx = 0 AND Coordy = 0, 'zero', if(metres[2] <= 50000, 'swapped', 'far')) AS cause
FROM measured
WHERE metres[1] > 50000
