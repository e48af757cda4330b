WITH placed AS (
    SELECT 'text' AS method, row_id, min(zipcode) AS zipcode FROM text_matches GROUP BY row_id
    UNION ALL SELECT 'nearest', row_id, zipcode FROM nearest_matches
    UNION ALL SELECT 'polygon', row_id, zipcode FROM polygon_matches
), relative AS (
    SELECT method, zipcode, bundle,
           price / nullif(avg(price) OVER (PARTITION BY method, bundle, normalized_size_units), 0) AS ratio
    FROM placed JOIN priced_observations USING (row_id) JOIN taxonomy ON uuid = spec_uuid
    WHERE bundle IS NOT NULL AND normalized_size_units IS NOT NULL
), metrics AS (
    SELECT method, zipcode, bundle, avg(ratio) AS food_metric FROM relative WHERE ratio IS NOT NULL GROUP BY ALL
)
SELECT method, bundle, count(*) AS n_zones, PEARSON(weighted_agi, food_metric) AS pearson_r
FROM metrics JOIN zone_weighted_income USING (zipcode)
GROUP BY ALL
