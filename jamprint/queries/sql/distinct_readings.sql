SELECT *, count(*) AS copies FROM bronze GROUP BY ALL
