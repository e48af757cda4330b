WITH relative AS (
    SELECT date_trunc('month', observed_at)::DATE AS month_start, zipcode, bundle,
           price / nullif(avg(price) OVER (PARTITION BY month_start, bundle, normalized_size_units), 0) AS ratio
    FROM grouped_observations
    WHERE observed_at IS NOT NULL
), metrics AS (
    SELECT month_start, zipcode, bundle, avg(ratio) AS food_metric FROM relative WHERE ratio IS NOT NULL GROUP BY ALL
)
SELECT month_start, bundle, count(*) AS n_zones, PEARSON(weighted_agi, food_metric) AS pearson_r
FROM metrics JOIN zone_weighted_income USING (zipcode)
GROUP BY ALL
