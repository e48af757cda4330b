WITH measures AS (
    SELECT *, unnest(['weighted_agi', 'agi_per_return']) AS income_measure,
           unnest([weighted_agi, sum_agi / sum_returns]) AS x
    FROM zone_price_index JOIN zone_weighted_income USING (zipcode)
), variants AS (
    SELECT bundle, income_measure, x, food_metric AS y,
           unnest(['equal', 'prices', 'returns']) AS weighting, unnest([1, n_prices, sum_returns]) AS w
    FROM measures
), centred AS (
    SELECT *, x - sum(w * x) OVER variant / sum(w) OVER variant AS dx,
           y - sum(w * y) OVER variant / sum(w) OVER variant AS dy
    FROM variants
    WHERE w > 0
    WINDOW variant AS (PARTITION BY bundle, income_measure, weighting)
)
SELECT bundle, income_measure, weighting, count(w) AS n_zones,
       CASE WHEN max(x) - min(x) >= 1e-9 AND max(y) - min(y) >= 1e-9
            THEN sum(w * dx * dy) / sqrt(sum(w * dx * dx) * sum(w * dy * dy)) END AS pearson_r
FROM (SELECT DISTINCT bundle, income_measure, weighting FROM variants)
LEFT JOIN centred USING (bundle, income_measure, weighting)
GROUP BY ALL
