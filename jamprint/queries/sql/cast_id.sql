SELECT raw.id AS spelling, count(*) AS lines, id FROM lines GROUP BY ALL
