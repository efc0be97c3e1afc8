SELECT id, datatime_ts, hour_mx, weight,
       avg(weight) OVER cell AS usual_mean,
       (weight - usual_mean) / nullif(stddev_samp(weight) OVER cell, 0) AS z_score
FROM usable
WINDOW cell AS (PARTITION BY id, hour_mx)
QUALIFY stddev_samp(weight) OVER cell >= 0.000001 AND abs(z_score) > 2.5
