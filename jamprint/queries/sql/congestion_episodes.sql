WITH congested AS (
    SELECT id, date_trunc('hour', datatime_ts) AS hour_start, max(weight) AS weight
    FROM usable
    GROUP BY ALL
    HAVING 2 * count(*) FILTER (lower(predominant_color) IN ('red', 'red_wine')) > count(*)
),
numbered AS (
    SELECT *, hour_start - to_hours(rank() OVER (PARTITION BY id ORDER BY hour_start)) AS episode
    FROM congested
)
SELECT id, min(hour_start) AS episode_start, max(hour_start) + INTERVAL 1 HOUR AS episode_end,
       count(*)::INT AS duration_hours, max(weight) AS max_weight
FROM numbered
GROUP BY id, episode
