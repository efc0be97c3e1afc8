FROM (SELECT id, hour_mx, linear_number FROM profile_lines)
PIVOT (avg(linear_number) FOR hour_mx IN (7, 9, 11, 13, 15, 17, 19, 21, 23))
