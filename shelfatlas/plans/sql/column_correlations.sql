WITH figures AS (
    SELECT i.zipcode, bundle,
           unnest(['food_metric', 'n_prices', 'weighted_agi', 'sum_returns', 'zone_value']) AS name,
           unnest([food_metric, n_prices, weighted_agi, sum_returns, zone_value]) AS figure
    FROM zone_price_index i
    LEFT JOIN zone_weighted_income w ON w.zipcode = i.zipcode
    LEFT JOIN zone_values v ON v.zipcode = printf('%05d', i.zipcode)
), pairs AS (
    SELECT bundle, a.name AS column_a, b.name AS column_b, if(b.figure IS NULL, NULL, a.figure) AS x,
           if(a.figure IS NULL, NULL, b.figure) AS y
    FROM figures a JOIN figures b USING (zipcode, bundle)
    WHERE a.name < b.name
)
SELECT bundle, column_a, column_b, count(x) AS n_rows, PEARSON(x, y) AS pearson_r
FROM pairs
GROUP BY bundle, column_a, column_b
