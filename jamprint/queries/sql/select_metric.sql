SELECT id, hour_mx, linear_number AS traffic_value FROM lines
