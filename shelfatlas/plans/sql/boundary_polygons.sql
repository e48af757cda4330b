SELECT stem, polygon_id, name, polygon, exclusions FROM outline_polygons JOIN boundary_names USING (stem, polygon_id)
