SELECT zipcode, count(*) AS n_records, sum(returns) AS sum_returns, sum(agi) AS sum_agi,
       sum(agi * returns) / sum(returns) AS weighted_agi
FROM income_records JOIN listed_zones USING (zipcode)
WHERE usable AND state = 'CA'
GROUP BY zipcode
HAVING sum(returns) <> 0
