WITH whole AS (FROM yearly_points WHERE Coordx + Coordy IS NOT NULL),
spans AS (
    SELECT id, min(catalog_year) AS oldest, max(catalog_year) AS newest FROM whole GROUP BY id
)
SELECT lines.id, datatime_ts, weight, whole.Coordx, whole.Coordy, catalog_year
FROM lines
LEFT JOIN spans USING (id)
LEFT JOIN whole
    ON whole.id = lines.id AND catalog_year = if(year_partition >= 2025, newest, oldest)
