SELECT 'income_records' AS table_name, count(*) AS n_rows, count(DISTINCT zipcode) AS n_zones,
       NULL::BIGINT AS n_bundle_rows
FROM income_records
UNION ALL SELECT 'zone_centroids', count(*), count(DISTINCT zipcode), NULL
FROM zone_centroids
UNION ALL SELECT 'taxonomy', count(*), NULL, count(*) FILTER (bundle = 'vegetables')
FROM taxonomy
UNION ALL SELECT 'observation_csv_load', count(*), NULL, NULL
FROM observation_csv_load
UNION ALL SELECT 'clean_observations', count(*), NULL, NULL
FROM clean_observations
UNION ALL SELECT 'assign_zone', count(*), count(DISTINCT zipcode), NULL
FROM assign_zone
UNION ALL SELECT 'bundled_observations', count(*), count(DISTINCT zipcode), count(*) FILTER (bundle = 'vegetables')
FROM bundled_observations
UNION ALL SELECT 'bundle_unit_mean_price', count(*), NULL, count(*) FILTER (bundle = 'vegetables')
FROM bundle_unit_mean_price
UNION ALL SELECT 'relative_prices', count(*), count(DISTINCT zipcode), count(*) FILTER (bundle = 'vegetables')
FROM relative_prices
UNION ALL SELECT 'income_price_pairs', count(*), count(DISTINCT zipcode), count(*) FILTER (bundle = 'vegetables')
FROM income_price_pairs
UNION ALL SELECT 'zone_weighted_income', count(*), count(DISTINCT zipcode), NULL
FROM zone_weighted_income
UNION ALL SELECT 'zone_price_index', count(*), count(DISTINCT zipcode), count(*) FILTER (bundle = 'vegetables')
FROM zone_price_index
UNION ALL SELECT 'zone_bundle_table', count(*), count(DISTINCT zipcode), count(*) FILTER (bundle = 'vegetables')
FROM zone_bundle_table
