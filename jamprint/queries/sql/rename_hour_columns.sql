SELECT * EXCLUDE (Coordx, Coordy) FROM gold
