SELECT zipcode, bundle, count(*) AS n_pairs, sum(returns) AS sum_returns, sum(agi_x_returns) AS sum_agi_x_returns
FROM income_price_pairs
GROUP BY ALL
