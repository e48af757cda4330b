SELECT * FROM polygon_bounds WHERE max_lon >= -125 AND min_lon <= -114 AND max_lat >= 32 AND min_lat <= 42.5
