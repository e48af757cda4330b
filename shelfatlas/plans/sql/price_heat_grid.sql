WITH relative AS (
    SELECT lon, lat, bundle, price / nullif(avg(price) OVER (PARTITION BY bundle, normalized_size_units), 0) AS ratio
    FROM positioned_observations JOIN taxonomy ON uuid = spec_uuid
    WHERE on_globe AND bundle IS NOT NULL AND normalized_size_units IS NOT NULL
)
SELECT zoom, floor(lon * 2 ^ zoom)::BIGINT AS cell_x, floor(lat * 2 ^ zoom)::BIGINT AS cell_y, bundle,
       count(*) AS n_prices, avg(ratio) AS food_metric
FROM (SELECT *, unnest([0, 2, 4, 6]) AS zoom FROM relative WHERE ratio IS NOT NULL)
GROUP BY ALL
