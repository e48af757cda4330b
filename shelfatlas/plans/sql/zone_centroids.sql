SELECT z.zipcode, latitude, longitude, lat_token, lon_token
FROM listed_zones z LEFT JOIN zone_tokens t ON t.zipcode = z.zipcode AND decimals = 2
