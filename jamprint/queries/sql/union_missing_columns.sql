SELECT id, coordx, coordy, avenida, point_id, lat, lon, remark
FROM (FROM locations_2024 UNION ALL BY NAME FROM locations_2025)
