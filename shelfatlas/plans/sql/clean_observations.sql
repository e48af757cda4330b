SELECT obs_id, loc_lat, loc_long, size, size_units, price, normalized_size_units, spec_uuid, spec_product
FROM priced_observations
