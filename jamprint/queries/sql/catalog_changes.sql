SELECT coalesce(a.id, b.id) AS id,
       CASE WHEN a.id IS NULL THEN 'added'
            WHEN b.id IS NULL THEN 'removed'
            WHEN a.Coordx + a.Coordy + b.Coordx + b.Coordy IS NULL THEN 'incomplete'
            WHEN a.Coordx = b.Coordx AND a.Coordy = b.Coordy THEN 'same'
            ELSE 'moved' END AS status,
       CASE WHEN status = 'moved' THEN 2 * 6371000 * asin(sqrt(
           sin(radians(b.Coordy - a.Coordy) / 2) ** 2
           + cos(radians(a.Coordy)) * cos(radians(b.Coordy))
               * sin(radians(b.Coordx - a.Coordx) / 2) ** 2
       )) END AS distance_m
FROM (FROM yearly_points WHERE catalog_year = 2024) AS a
FULL JOIN (FROM yearly_points WHERE catalog_year = 2025) AS b ON a.id = b.id
WHERE coalesce(a.id, b.id) IS NOT NULL
