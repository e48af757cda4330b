SELECT obs_id, zipcode, coalesce(n_zones, 0) AS n_zones
FROM priced_observations LEFT JOIN polygon_matches USING (row_id)
