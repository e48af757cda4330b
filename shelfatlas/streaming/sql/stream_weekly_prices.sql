SELECT week_start, zipcode, bundle, normalized_size_units, count(*) AS n_prices,
       count(*) FILTER (received_at >= week_start + INTERVAL 7 DAY) AS n_late,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM (SELECT *, date_trunc('week', observed_at)::DATE AS week_start
      FROM grouped_observations WHERE observed_at IS NOT NULL)
GROUP BY ALL
