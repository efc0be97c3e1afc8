SELECT raw.linear_color_weighting AS spelling, count(*) AS lines, linear_number AS weight
FROM lines
GROUP BY ALL
