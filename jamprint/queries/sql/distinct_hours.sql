SELECT DISTINCT hour_mx FROM lines
