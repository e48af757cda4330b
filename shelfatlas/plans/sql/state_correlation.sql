SELECT state, bundle, count(*) AS n_zones, PEARSON(weighted_agi, food_metric) AS pearson_r
FROM zone_price_index JOIN weighted_income_by_state USING (zipcode)
GROUP BY ALL
