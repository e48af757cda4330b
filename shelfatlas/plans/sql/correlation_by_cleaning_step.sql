WITH received AS (
    SELECT obs_id, loc_lat, loc_long, spec_uuid, normalized_size_units, price FROM clean_observations
), repaired AS (
    SELECT * FROM received
    UNION
    SELECT obs_id, loc_lat, loc_long, spec_uuid, normalized_size_units, NUMBER(normalized_price)
    FROM repair_shifted_rows
), spread AS (
    SELECT *, median(deviation) OVER (PARTITION BY spec_uuid, normalized_size_units) AS mad
    FROM (SELECT *, abs(price - median(price) OVER (PARTITION BY spec_uuid, normalized_size_units)) AS deviation
          FROM repaired)
), steps AS (
    SELECT 'as_received' AS step, * FROM received
    UNION ALL SELECT DISTINCT 'copies_removed', * FROM received
    UNION ALL SELECT 'shifts_repaired', * FROM repaired
    UNION ALL SELECT 'outliers_removed', * EXCLUDE (deviation, mad)
    FROM spread
    WHERE mad = 0 OR 0.6745 * deviation / mad <= 3.5
), zones AS (
    SELECT obs_id, min(zipcode) AS zipcode
    FROM repaired JOIN zone_centroids ON contains(loc_lat, lat_token) AND contains(loc_long, lon_token)
    GROUP BY obs_id
), relative AS (
    SELECT step, zipcode, bundle,
           price / nullif(avg(price) OVER (PARTITION BY step, bundle, normalized_size_units), 0) AS ratio
    FROM steps JOIN zones USING (obs_id) JOIN taxonomy ON uuid = spec_uuid
    WHERE bundle IS NOT NULL AND normalized_size_units IS NOT NULL
), metrics AS (
    SELECT step, zipcode, bundle, avg(ratio) AS food_metric FROM relative WHERE ratio IS NOT NULL GROUP BY ALL
)
SELECT step, bundle, count(*) AS n_zones, PEARSON(weighted_agi, food_metric) AS pearson_r
FROM metrics JOIN zone_weighted_income USING (zipcode)
GROUP BY ALL
