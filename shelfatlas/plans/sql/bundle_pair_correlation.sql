SELECT a.bundle AS bundle_a, b.bundle AS bundle_b, count(*) AS n_zones,
       PEARSON(a.food_metric, b.food_metric) AS pearson_r
FROM zone_price_index a JOIN zone_price_index b ON a.zipcode = b.zipcode AND a.bundle < b.bundle
GROUP BY ALL
