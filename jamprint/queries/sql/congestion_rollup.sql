SELECT CASE grouping(local_year, local_month, local_day)
           WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS grain,
       local_year, local_month, local_day,
       count(*) AS readings, count(DISTINCT id) AS locations, avg(weight) AS traffic_mean
FROM (
    SELECT id, weight, year(local_date)::INT AS local_year, month(local_date)::INT AS local_month,
           day(local_date)::INT AS local_day
    FROM usable
)
GROUP BY ROLLUP (local_year, local_month, local_day)
HAVING readings > 0
