SELECT bundle, side,
       row_number() OVER (PARTITION BY bundle, side
             ORDER BY direction * round(food_metric, 9), zipcode)::INTEGER AS price_rank,
       zipcode, n_prices, food_metric
FROM (SELECT *, unnest(['dearest', 'cheapest']) AS side, unnest([-1, 1]) AS direction FROM zone_price_index)
WHERE n_prices >= 5
QUALIFY price_rank <= 10
