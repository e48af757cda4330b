SELECT count(*) FILTER (r < 0) AS n_negative, count(*) FILTER (r > 0) AS n_positive,
       count(*) FILTER (r = 0) AS n_zero, count(*) FILTER (r IS NULL) AS n_undefined
FROM (SELECT round(pearson_r, 9) AS r FROM price_income_correlation)
