WITH contents AS (
    SELECT file_path,
           list_sort(list([
               id, predominant_color, exponential_color_weighting, linear_color_weighting,
               diffuse_logic_traffic
           ])) AS content
    FROM snapshot_rows
    GROUP BY ALL
)
SELECT file_path,
       min(file_path) OVER copies AS first_path,
       count(*) OVER copies AS group_files,
       count(DISTINCT datatime) OVER copies > 1 AS stamps_differ
FROM contents JOIN paths USING (file_path)
WINDOW copies AS (PARTITION BY content)
QUALIFY group_files > 1
