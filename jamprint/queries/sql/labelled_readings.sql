-- The readings that the traffic class model learns from or is applied to.
SELECT id, datatime_ts, weight AS linear_weight, exponential_weight,
       if(upper(diffuse_logic_traffic) IN ('B', 'MB', 'MA', 'A'),
          upper(diffuse_logic_traffic), NULL) AS traffic_class
FROM usable
WHERE exponential_weight IS NOT NULL
