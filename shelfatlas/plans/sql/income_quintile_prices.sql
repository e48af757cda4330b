WITH quintiles AS (
    SELECT zipcode,
           (1 + 5 * (rank() OVER (ORDER BY round(weighted_agi, 4)) - 1) // count(*) OVER ())::INTEGER AS quintile
    FROM zone_weighted_income SEMI JOIN zone_bundle_table USING (zipcode)
)
SELECT bundle, quintile, count(*) AS n_zones, avg(weighted_agi) AS avg_weighted_agi, avg(food_metric) AS avg_food_metric
FROM zone_bundle_table JOIN quintiles USING (zipcode)
GROUP BY ALL
