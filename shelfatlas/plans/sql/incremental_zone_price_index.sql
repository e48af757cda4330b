WITH located AS (
    SELECT obs_id, spec_uuid, normalized_size_units, NUMBER(normalized_price) AS price, min(zipcode) AS zipcode
    FROM merge_observation_deliveries
    JOIN zone_centroids ON contains(loc_lat, lat_token) AND contains(loc_long, lon_token)
    GROUP BY ALL
), relative AS (
    SELECT zipcode, bundle, price / nullif(avg(price) OVER (PARTITION BY bundle, normalized_size_units), 0) AS ratio
    FROM located JOIN taxonomy ON uuid = spec_uuid
    WHERE bundle IS NOT NULL AND normalized_size_units IS NOT NULL
)
SELECT zipcode, bundle, count(*) AS n_prices, avg(ratio) AS food_metric
FROM relative
WHERE ratio IS NOT NULL
GROUP BY ALL
