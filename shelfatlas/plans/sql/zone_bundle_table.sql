SELECT zipcode, bundle, sum(agi_x_returns) / sum(returns) AS weighted_agi, avg(demeaned_price) AS food_metric
FROM income_price_pairs
GROUP BY zipcode, bundle
HAVING sum(returns) <> 0
