SELECT hour_mx,
       count(datatime_ts) AS readings,
       count(DISTINCT id) AS locations,
       count(DISTINCT local_date) AS local_days,
       hour_mx IN (FROM profile_hours) AS is_target,
       if(readings = 0, 'missing', if(hour_mx IN (FROM profile_hours), 'kept', 'dropped')) AS status
FROM (SELECT range::INT AS hour_mx FROM range(24))
LEFT JOIN lines USING (hour_mx)
GROUP BY hour_mx
