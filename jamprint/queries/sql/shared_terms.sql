-- The stages that the other files in this folder select from.
WITH
profile_hours AS (SELECT unnest([7, 9, 11, 13, 15, 17, 19, 21, 23]) AS hour_mx),
paths AS (
    SELECT file_path,
           regexp_extract(file_path, '[^/]*$') AS file_name,
           split_part(file_path, '/', 2) AS district,
           regexp_matches(file_name, '\.[cC][sS][vV]$') AS is_csv,
           regexp_extract(file_name, '[0-9]{14}') AS datatime,
           try_cast(datatime[9:10] AS INT) AS stamp_hour,
           try_strptime(datatime, '%Y%m%d%H%M%S') AS datatime_ts,
           year(datatime_ts)::INT AS year_partition,
           timezone('America/Mexico_City', timezone('UTC', datatime_ts)) AS datatime_mx,
           hour(datatime_mx)::INT AS hour_mx,
           datatime_mx::DATE AS local_date
    FROM (SELECT file_path FROM snapshot_rows UNION SELECT file_path FROM snapshot_files)
),
csv_files AS (SELECT * FROM snapshot_files JOIN paths USING (file_path) WHERE is_csv),
catalog_text AS (
    SELECT 2024 AS catalog_year, id, coordx AS x, coordy AS y FROM locations_2024
    UNION ALL
    SELECT 2025, point_id, lon, lat FROM locations_2025
),
numbers AS (
    SELECT spelling,
           try_cast(regexp_extract(spelling, '[^\x00-\x20]+') AS DOUBLE) AS parsed,
           CASE WHEN NOT isinf(parsed) THEN parsed END AS number,
           CASE WHEN isfinite(parsed) THEN parsed END AS finite,
           try_cast(trunc(finite) AS INT) AS whole
    FROM (
        SELECT unnest([id, exponential_color_weighting, linear_color_weighting]) AS spelling
        FROM snapshot_rows
        UNION
        SELECT unnest([id, x, y]) FROM catalog_text
    )
    WHERE regexp_full_match(
        spelling,
        '[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan))[\x00-\x20]*'
    )
),
catalog_entries AS (
    SELECT catalog_year, i.whole AS id, lon.finite AS Coordx, lat.finite AS Coordy
    FROM catalog_text AS c
    LEFT JOIN numbers AS i ON i.spelling = c.id
    LEFT JOIN numbers AS lon ON lon.spelling = c.x
    LEFT JOIN numbers AS lat ON lat.spelling = c.y
),
yearly_points AS (
    SELECT catalog_year, id, min(Coordx) AS Coordx, min(Coordy) AS Coordy
    FROM catalog_entries
    GROUP BY ALL
),
points AS (
    SELECT id, arg_min(Coordx, catalog_year) AS Coordx, arg_min(Coordy, catalog_year) AS Coordy
    FROM yearly_points
    GROUP BY id
),
lines AS (
    SELECT i.whole AS id,
           t.* EXCLUDE (file_path),
           paths.*,
           l.number AS linear_number,
           l.finite AS weight,
           e.number AS exponential_number,
           e.finite AS exponential_weight,
           Coordx,
           Coordy
    FROM (
        SELECT r AS raw,
               file_path,
               arrived_at,
               nullif(
                   regexp_replace(COLUMNS('color|traffic'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                   ''
               )
        FROM snapshot_rows AS r
    ) AS t
    JOIN paths USING (file_path)
    LEFT JOIN numbers AS i ON i.spelling = raw.id
    LEFT JOIN numbers AS l ON l.spelling = raw.linear_color_weighting
    LEFT JOIN numbers AS e ON e.spelling = raw.exponential_color_weighting
    LEFT JOIN points ON points.id = i.whole
),
bronze AS (
    SELECT id, predominant_color, exponential_color_weighting, linear_color_weighting,
           diffuse_logic_traffic, Coordx, Coordy, datatime
    FROM lines
),
homes AS (
    SELECT id, district
    FROM lines
    GROUP BY id, district
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, district) = 1
),
usable AS (
    SELECT * FROM lines WHERE id IS NOT NULL AND datatime_ts IS NOT NULL AND weight IS NOT NULL
),
profile_lines AS (SELECT * FROM lines SEMI JOIN profile_hours USING (hour_mx)),
profile_readings AS (SELECT * FROM usable SEMI JOIN profile_hours USING (hour_mx)),
gold AS (
    FROM (SELECT id, Coordx, Coordy, hour_mx, linear_number FROM profile_lines)
    PIVOT (avg(linear_number) FOR hour_mx IN (
        7 AS traffic_07, 9 AS traffic_09, 11 AS traffic_11, 13 AS traffic_13, 15 AS traffic_15,
        17 AS traffic_17, 19 AS traffic_19, 21 AS traffic_21, 23 AS traffic_23
    ))
),
cells AS (
    SELECT *,
           feature[9:10]::INT AS hour_mx,
           coalesce(NOT isnan(mean), false) AS is_known,
           if(is_known, mean, 0) AS filled
    FROM gold UNPIVOT INCLUDE NULLS (mean FOR feature IN (COLUMNS('traffic_')))
),
pattern_cells AS (
    SELECT *, feature[9:10]::INT AS hour_mx
    FROM pattern_curves UNPIVOT (drawn FOR feature IN (COLUMNS('traffic_')))
),
nearest AS (
    SELECT id, Coordx, Coordy, cluster_id, sum((filled - drawn) ** 2) AS squared
    FROM cells JOIN pattern_cells USING (feature)
    GROUP BY id, Coordx, Coordy, cluster_id
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY round(squared, 9), cluster_id) = 1
),
cluster_cells AS (
    SELECT cells.*, cluster_id FROM cells JOIN nearest ON cells.id IS NOT DISTINCT FROM nearest.id
)
