FROM (
    SELECT id, Coordx, Coordy, hour_mx, exponential_number
    FROM lines
    WHERE hour_mx IN (1, 7, 9, 11, 13, 15, 17, 19, 21, 23)
)
PIVOT (avg(exponential_number) FOR hour_mx IN (
    1 AS traffic_01, 7 AS traffic_07, 9 AS traffic_09, 11 AS traffic_11, 13 AS traffic_13,
    15 AS traffic_15, 17 AS traffic_17, 19 AS traffic_19, 21 AS traffic_21, 23 AS traffic_23
))
