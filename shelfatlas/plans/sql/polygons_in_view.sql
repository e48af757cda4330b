SELECT stem, polygon_id, name, min_lon, max_lon, min_lat, max_lat FROM visible_polygons
