WITH relative AS (
    SELECT zipcode, bundle, price / nullif(median(price) OVER (PARTITION BY bundle, normalized_size_units), 0) AS ratio
    FROM grouped_observations
), metrics AS (
    SELECT zipcode, bundle, median(ratio) AS food_metric FROM relative WHERE ratio IS NOT NULL GROUP BY ALL
)
SELECT bundle, count(*) AS n_zones, PEARSON(weighted_agi, food_metric) AS pearson_r
FROM metrics JOIN zone_weighted_income USING (zipcode)
GROUP BY bundle
