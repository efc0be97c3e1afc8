SELECT id, Coordx, Coordy, coalesce(nullif(COLUMNS('traffic_'), 'nan'::DOUBLE), 0) FROM gold
