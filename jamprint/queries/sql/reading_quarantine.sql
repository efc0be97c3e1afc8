SELECT file_path, raw.id, raw.predominant_color, raw.exponential_color_weighting,
       raw.linear_color_weighting, raw.diffuse_logic_traffic,
       CASE WHEN lines.id IS NULL THEN 'bad_id'
            WHEN datatime = '' THEN 'no_stamp'
            WHEN datatime_ts IS NULL THEN 'bad_stamp'
            WHEN weight + exponential_weight IS NULL THEN 'bad_weight'
            WHEN weight NOT BETWEEN 0 AND 1 OR exponential_weight NOT BETWEEN 0 AND 1
                THEN 'weight_range'
            WHEN coalesce(lower(lines.predominant_color), '')
                NOT IN ('green', 'orange', 'red', 'red_wine') THEN 'bad_color'
            WHEN coalesce(upper(lines.diffuse_logic_traffic), '')
                NOT IN ('B', 'MB', 'MA', 'A') THEN 'bad_class' END AS reason
FROM lines
WHERE reason IS NOT NULL
