SELECT obs_id, loc_lat, loc_long, size, size_units, normalized_price, normalized_size_units, spec_uuid, spec_product
FROM observations
WHERE normalized_price <> 'g'
