SELECT bundle, normalized_size_units, count(*) AS n_prices, avg(price) AS avg_nprice
FROM grouped_observations
GROUP BY ALL
