SELECT id, x AS Coordx, y AS Coordy FROM catalog_text
