SELECT row_id, zipcode,
       2 * 6371 * asin(least(1, sqrt(sin(radians(lat - latitude) / 2) ^ 2
           + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(lon - longitude) / 2) ^ 2))) AS distance_km
FROM positioned_observations JOIN zone_centroids ON on_globe AND abs(lat - latitude) < 0.05
WHERE distance_km <= 5
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY round(distance_km, 9), zipcode) = 1
