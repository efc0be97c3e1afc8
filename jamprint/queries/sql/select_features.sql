SELECT id, COLUMNS('^traffic_') FROM gold
