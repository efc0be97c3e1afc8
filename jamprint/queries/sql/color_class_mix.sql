SELECT hour_mx,
       if(lower(predominant_color) IN ('green', 'orange', 'red', 'red_wine'),
          lower(predominant_color), 'other') AS color,
       if(upper(diffuse_logic_traffic) IN ('B', 'MB', 'MA', 'A'),
          upper(diffuse_logic_traffic), 'other') AS traffic_class,
       count(*) AS readings,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY hour_mx) AS share_pct,
       avg(weight) AS traffic_mean
FROM usable
GROUP BY hour_mx, color, traffic_class
