SELECT bundle, count(*) AS n_zones, PEARSON(weighted_agi, food_metric) AS pearson_r
FROM zone_bundle_table
GROUP BY bundle
