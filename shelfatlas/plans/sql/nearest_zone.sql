SELECT obs_id, zipcode, distance_km FROM priced_observations LEFT JOIN nearest_matches USING (row_id)
