SELECT hour_mx,
       count(feature) AS profiles,
       count(feature) - count(mean) AS null_cells,
       count(*) FILTER (isnan(mean)) AS nan_cells,
       100 * (null_cells + nan_cells) / nullif(profiles, 0) AS filled_pct
FROM profile_hours LEFT JOIN cells USING (hour_mx)
GROUP BY hour_mx
