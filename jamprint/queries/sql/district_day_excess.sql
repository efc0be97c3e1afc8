WITH hours AS (
    SELECT district, id, local_date, hour_mx, avg(weight) AS seen FROM usable GROUP BY ALL
),
habits AS (SELECT district, id, hour_mx, avg(seen) AS usual FROM hours GROUP BY ALL)
SELECT district, local_date, count(*) AS location_hours, avg(seen) AS traffic_mean,
       avg(usual) AS usual_mean, traffic_mean - usual_mean AS excess
FROM hours JOIN habits USING (district, id, hour_mx)
GROUP BY district, local_date
