WITH maxima AS (
    SELECT bundle, max(weighted_agi) AS max_agi, max(food_metric) AS max_metric FROM zone_bundle_table GROUP BY bundle
)
SELECT m.bundle, stem, polygon_id, name,
       coalesce(z.weighted_agi, 0) AS weighted_agi, coalesce(z.food_metric, 0) AS food_metric,
       coalesce(z.weighted_agi, 0) / nullif(max_agi, 0) AS agi_shade,
       coalesce(z.food_metric, 0) / nullif(max_metric, 0) AS food_shade
FROM visible_polygons JOIN maxima m ON true
LEFT JOIN zone_bundle_table z ON z.bundle = m.bundle AND z.zipcode = WHOLE_NUMBER(name)
