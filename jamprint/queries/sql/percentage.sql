SELECT 100 * count(id) / nullif(count(*), 0) AS id_pct,
       100 * count(datatime_ts) / nullif(count(*), 0) AS datatime_ts_pct,
       100 * count(weight) / nullif(count(*), 0) AS weight_pct
FROM lines
