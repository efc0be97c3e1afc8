SELECT id, arg_max(Coordx, catalog_year) AS Coordx, arg_max(Coordy, catalog_year) AS Coordy
FROM yearly_points
GROUP BY id
