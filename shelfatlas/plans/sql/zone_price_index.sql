SELECT zipcode, bundle, count(*) AS n_prices, avg(demeaned_price) AS food_metric FROM relative_prices GROUP BY ALL
