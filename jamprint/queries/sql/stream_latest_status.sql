SELECT DISTINCT ON (id)
       id, datatime_ts, weight, arrived_at, count(*) OVER (PARTITION BY id) AS readings,
       Coordx, Coordy
FROM usable
ORDER BY datatime_ts DESC, arrived_at DESC, weight DESC
