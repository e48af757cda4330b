WITH points AS (
    SELECT zipcode, weighted_agi, food_metric, pearson_r, weighted_agi / nullif(max(weighted_agi) OVER (), 0) AS shade
    FROM zone_bundle_table JOIN price_income_correlation USING (bundle)
    WHERE bundle = 'vegetables'
)
SELECT zipcode, weighted_agi, food_metric, pearson_r, count(name) AS n_polygons,
       max(shade) FILTER (name IS NOT NULL) AS shade
FROM points LEFT JOIN (SELECT name FROM visible_polygons) ON name = printf('%05d', zipcode)
GROUP BY zipcode, weighted_agi, food_metric, pearson_r
