SELECT hour_mx,
       (row_number() OVER (PARTITION BY hour_mx ORDER BY round(mean, 9) DESC, id))::INT AS rank_no,
       id, mean AS traffic_mean, Coordx, Coordy
FROM cells
WHERE is_known AND id IS NOT NULL
QUALIFY rank_no <= 10
