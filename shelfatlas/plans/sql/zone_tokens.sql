-- Each listed ZIP's centroid, rounded as a decimal number and printed at every precision.
WITH fixed AS (
    SELECT z.zipcode, latitude, longitude, unnest([1, 2, 3, 4]) AS decimals,
           unnest([0.05, 0.005, 0.0005, 0.00005]) AS half,
           abs(latitude)::VARCHAR::DECIMAL(30, 18) AS lat, abs(longitude)::VARCHAR::DECIMAL(30, 18) AS lon
    FROM listed_zones z JOIN gazetteer g ON try_cast(g.zipcode AS BIGINT) = z.zipcode
    WHERE isfinite(latitude) AND isfinite(longitude)
), rounded AS (
    SELECT *, left((lat + half)::VARCHAR, decimals - 18) AS lat_digits,
           left((lon + half)::VARCHAR, decimals - 18) AS lon_digits
    FROM fixed
)
SELECT decimals, zipcode, latitude, longitude,
       if(latitude < 0, '-', '') || regexp_replace(lat_digits, '(\.\d+?)0*$', '\1') AS lat_token,
       if(longitude < 0, '-', '') || regexp_replace(lon_digits, '(\.\d+?)0*$', '\1') AS lon_token
FROM rounded
