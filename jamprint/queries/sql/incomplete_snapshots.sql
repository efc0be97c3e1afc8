SELECT *, median(locations) OVER (PARTITION BY district) AS usual_locations
FROM (SELECT file_path, district, count(DISTINCT id) AS locations FROM lines GROUP BY ALL)
QUALIFY 10 * locations < 9 * usual_locations
