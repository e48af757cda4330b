WITH lines AS (
    SELECT bundle, regr_slope(food_metric, weighted_agi) AS slope,
           regr_intercept(food_metric, weighted_agi) AS intercept,
           regr_sxx(food_metric, weighted_agi) AS sxx
    FROM zone_bundle_table JOIN price_income_correlation USING (bundle)
    WHERE pearson_r IS NOT NULL
    GROUP BY bundle
), fits AS (
    SELECT bundle, slope, intercept, sxx, sum((food_metric - intercept - slope * weighted_agi) ^ 2) AS squares
    FROM zone_bundle_table JOIN lines USING (bundle)
    GROUP BY ALL
), widths AS (
    SELECT *, CASE WHEN n_zones > 3 THEN tanh(1.96 / sqrt(n_zones - 3)) END AS t FROM price_income_correlation
)
-- tanh(a + b) = (tanh a + tanh b) / (1 + tanh a * tanh b), which also holds where pearson_r is 1 or -1.
SELECT bundle, n_zones, pearson_r, slope, intercept,
       CASE WHEN n_zones > 2 THEN sqrt(squares / (n_zones - 2) / sxx) END AS slope_std_error,
       (pearson_r - t) / (1 - pearson_r * t) AS r_low, (pearson_r + t) / (1 + pearson_r * t) AS r_high
FROM widths LEFT JOIN fits USING (bundle)
