WITH baskets AS (
    SELECT zipcode, count(*) AS n_bundles, sum(food_metric * weight) / sum(weight) AS basket_index
    FROM (SELECT *, sum(n_prices) OVER (PARTITION BY bundle) AS weight FROM zone_price_index)
    GROUP BY zipcode
), zones AS (
    SELECT *, sum_agi / sum_returns AS agi_per_return,
           sum(sum_agi) OVER () / nullif(sum(sum_returns) OVER (), 0) AS overall
    FROM baskets JOIN zone_weighted_income USING (zipcode)
)
SELECT zipcode, n_bundles, basket_index, agi_per_return,
       CASE WHEN agi_per_return > 0 AND overall > 0 THEN basket_index * overall / agi_per_return END AS burden
FROM zones
