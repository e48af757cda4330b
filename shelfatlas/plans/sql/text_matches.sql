SELECT row_id, zipcode
FROM priced_observations JOIN zone_centroids ON contains(loc_lat, lat_token) AND contains(loc_long, lon_token)
