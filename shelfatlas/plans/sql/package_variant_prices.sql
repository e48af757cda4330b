WITH packages AS (
    SELECT *, avg(price) OVER (PARTITION BY spec_uuid, normalized_size_units) AS product_price
    FROM (SELECT *, NUMBER(size) AS pack_size FROM clean_observations)
    WHERE pack_size > 0 AND spec_uuid IS NOT NULL AND normalized_size_units IS NOT NULL AND size_units IS NOT NULL
)
SELECT spec_uuid, normalized_size_units, pack_size, size_units, count(*) AS n_prices, avg(price) AS avg_price,
       avg(price) / nullif(any_value(product_price), 0) AS price_ratio
FROM packages
GROUP BY ALL
