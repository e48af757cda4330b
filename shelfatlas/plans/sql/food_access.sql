WITH visits AS (
    SELECT DISTINCT obs_id, place_id, lon, lat, spec_uuid
    FROM positioned_observations
    WHERE on_globe AND place_id IS NOT NULL
), shops AS (
    SELECT place_id, median(lon) AS lon, median(lat) AS lat FROM visits GROUP BY place_id
), sold AS (
    SELECT DISTINCT place_id, bundle FROM visits JOIN taxonomy ON uuid = spec_uuid WHERE bundle IS NOT NULL
), distances AS (
    SELECT zipcode, bundle, place_id,
           2 * 6371 * asin(least(1, sqrt(sin(radians(lat - latitude) / 2) ^ 2
               + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(lon - longitude) / 2) ^ 2))) AS distance_km
    FROM shops JOIN sold USING (place_id) JOIN zone_centroids ON latitude IS NOT NULL
)
SELECT zipcode, bundle, count(*) FILTER (distance_km <= 5) OVER (PARTITION BY zipcode, bundle) AS n_shops, place_id,
       distance_km, weighted_agi
FROM distances LEFT JOIN zone_weighted_income USING (zipcode)
QUALIFY row_number() OVER (PARTITION BY zipcode, bundle ORDER BY round(distance_km, 9), place_id) = 1
