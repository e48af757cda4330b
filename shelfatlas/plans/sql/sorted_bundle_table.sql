SELECT row_number() OVER (ORDER BY bundle, zipcode) AS sort_position, bundle, zipcode, weighted_agi, food_metric
FROM zone_bundle_table
