SELECT stem, polygon_id, name AS zipcode, polygon, exclusions, coalesce(v.zone_value, 0) AS zone_value,
       coalesce(v.zone_value, 0) / (SELECT nullif(max(zone_value), 0) FROM zone_values) AS shade
FROM visible_polygons LEFT JOIN zone_values v ON v.zipcode = name
