SELECT *, list_count([*COLUMNS('traffic_')])::INT AS hours_present
FROM (SELECT id, local_date, hour_mx, weight FROM profile_readings)
PIVOT (avg(weight) FOR hour_mx IN (
    7 AS traffic_07, 9 AS traffic_09, 11 AS traffic_11, 13 AS traffic_13, 15 AS traffic_15,
    17 AS traffic_17, 19 AS traffic_19, 21 AS traffic_21, 23 AS traffic_23
))
