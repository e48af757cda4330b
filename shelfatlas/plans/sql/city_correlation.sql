WITH relative AS (
    SELECT state, city, o.zipcode, bundle,
           price / nullif(avg(price) OVER (PARTITION BY state, city, bundle, normalized_size_units), 0) AS ratio
    FROM grouped_observations o JOIN gazetteer g ON try_cast(g.zipcode AS BIGINT) = o.zipcode
    WHERE state IS NOT NULL AND city IS NOT NULL
), points AS (
    SELECT state, city, zipcode, bundle, sum(agi * returns) / sum(returns) AS weighted_agi, avg(ratio) AS food_metric
    FROM relative JOIN income_records USING (state, zipcode)
    WHERE usable AND ratio IS NOT NULL
    GROUP BY ALL
    HAVING sum(returns) <> 0
)
SELECT state, city, bundle, count(*) AS n_zones, PEARSON(weighted_agi, food_metric) AS pearson_r
FROM points
GROUP BY ALL
