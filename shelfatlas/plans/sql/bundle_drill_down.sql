SELECT zipcode, latitude, longitude, n_records, z.weighted_agi, n_prices, z.food_metric
FROM zone_bundle_table z
JOIN zone_price_index USING (zipcode, bundle)
JOIN zone_weighted_income USING (zipcode)
JOIN zone_centroids USING (zipcode)
WHERE bundle = 'vegetables'
