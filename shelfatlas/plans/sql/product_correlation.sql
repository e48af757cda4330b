WITH points AS (
    SELECT spec_uuid, normalized_size_units, zipcode, weighted_agi, count(*) AS n, avg(price) AS mean_price
    FROM assign_zone JOIN zone_weighted_income USING (zipcode)
    WHERE spec_uuid IS NOT NULL AND normalized_size_units IS NOT NULL
    GROUP BY ALL
)
SELECT spec_uuid, normalized_size_units, sum(n)::BIGINT AS n_prices, count(*) AS n_zones,
       PEARSON(weighted_agi, mean_price) AS pearson_r
FROM points
GROUP BY ALL
