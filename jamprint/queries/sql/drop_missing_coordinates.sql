SELECT * FROM gold WHERE Coordx + Coordy IS NOT NULL
