SELECT z.bundle, z.zipcode, pearson_r, PEARSON(o.weighted_agi, o.food_metric) AS r_without
FROM zone_bundle_table z
JOIN price_income_correlation USING (bundle)
LEFT JOIN zone_bundle_table o ON o.bundle = z.bundle AND o.zipcode <> z.zipcode
GROUP BY ALL
