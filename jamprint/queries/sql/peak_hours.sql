SELECT id,
       count(*)::INT AS hours_present,
       first(hour_mx ORDER BY round(mean, 9) DESC, hour_mx) AS peak_hour,
       first(mean ORDER BY round(mean, 9) DESC, hour_mx) AS peak_mean,
       first(hour_mx ORDER BY round(mean, 9), hour_mx) AS calm_hour,
       first(mean ORDER BY round(mean, 9), hour_mx) AS calm_mean
FROM cells
WHERE is_known AND id IS NOT NULL
GROUP BY id
