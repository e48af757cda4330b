SELECT obs_id, loc_lat, loc_long, spec_uuid, normalized_size_units, price, zipcode FROM assigned_observations
