SELECT id, feature, ((hour_mx - 7) // 2)::INT AS feature_index, filled AS raw_value,
       coalesce(
           (filled - avg(filled) OVER hours) / nullif(stddev_samp(filled) OVER hours, 0), 0
       ) AS scaled_value
FROM cells
WINDOW hours AS (PARTITION BY feature)
