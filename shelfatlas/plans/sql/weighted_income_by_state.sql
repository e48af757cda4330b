SELECT state, zipcode, count(*) AS n_records, sum(returns) AS sum_returns, sum(agi) AS sum_agi,
       sum(agi * returns) / sum(returns) AS weighted_agi
FROM income_records
WHERE usable
GROUP BY state, zipcode
HAVING sum(returns) <> 0
