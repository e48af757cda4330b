SELECT 'income_records' AS table_name, count(*) AS n_rows FROM income_records
UNION ALL SELECT 'zone_centroids', count(*) FROM zone_centroids
UNION ALL SELECT 'clean_observations', count(*) FROM clean_observations
UNION ALL SELECT 'assign_zone', count(*) FROM assign_zone
UNION ALL SELECT 'bundle_unit_mean_price', count(*) FROM bundle_unit_mean_price
UNION ALL SELECT 'relative_prices', count(*) FROM relative_prices
UNION ALL SELECT 'zone_weighted_income', count(*) FROM zone_weighted_income
UNION ALL SELECT 'zone_price_index', count(*) FROM zone_price_index
UNION ALL SELECT 'zone_bundle_table', count(*) FROM zone_bundle_table
