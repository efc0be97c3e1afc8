SELECT catalog_year - 2024 AS source, id, Coordx, Coordy FROM catalog_entries
