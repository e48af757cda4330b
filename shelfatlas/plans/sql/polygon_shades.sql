SELECT stem, polygon_id, name AS zipcode, coalesce(v.zone_value, 0) AS zone_value,
       coalesce(v.zone_value, 0) / (SELECT nullif(max_value, 0) FROM largest_zone_value) AS shade
FROM boundary_names LEFT JOIN zone_values v ON v.zipcode = name
