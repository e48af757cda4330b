WITH covered AS (
    SELECT zipcode, lat_token IS NOT NULL AS has_centroid,
           zipcode IN (SELECT zipcode FROM zone_weighted_income) AS has_income,
           (SELECT count(*) FROM assigned_observations o WHERE o.zipcode = z.zipcode) AS n_observations,
           (SELECT count(DISTINCT place_id) FROM assigned_observations o WHERE o.zipcode = z.zipcode) AS n_places,
           (SELECT count(*) FROM zone_price_index i WHERE i.zipcode = z.zipcode) AS n_bundles
    FROM zone_centroids z
)
SELECT *, (SELECT count(DISTINCT bundle) FROM zone_price_index) - n_bundles AS n_bundles_missing FROM covered
