SELECT year_partition, count(*) AS lines FROM lines GROUP BY ALL
