WITH matched AS (
    SELECT decimals, row_id, count(*) AS n_matches, min(zipcode) AS winner
    FROM priced_observations JOIN zone_tokens ON contains(loc_lat, lat_token) AND contains(loc_long, lon_token)
    GROUP BY ALL
)
SELECT decimals, count(row_id) AS n_matched, count(*) FILTER (n_matches > 1) AS n_ambiguous,
       (SELECT count(*) FROM priced_observations) - count(row_id) AS n_unmatched, count(DISTINCT winner) AS n_zones
FROM (SELECT unnest([1, 2, 3, 4]) AS decimals) LEFT JOIN matched USING (decimals)
GROUP BY decimals
