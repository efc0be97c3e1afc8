WITH around AS (
    SELECT *,
           max(hour_mx) FILTER (is_known) OVER up AS below_hour,
           arg_max(mean, hour_mx) FILTER (is_known) OVER up AS below,
           min(hour_mx) FILTER (is_known) OVER down AS above_hour,
           arg_min(mean, hour_mx) FILTER (is_known) OVER down AS above
    FROM cells
    WINDOW up AS (PARTITION BY id ORDER BY hour_mx), down AS (PARTITION BY id ORDER BY hour_mx DESC)
)
SELECT id,
       hour_mx,
       coalesce(
           below + (above - below) * (hour_mx - below_hour) / nullif(above_hour - below_hour, 0),
           below,
           above
       ) AS traffic_mean,
       NOT is_known AS is_filled
FROM around
WHERE traffic_mean IS NOT NULL
