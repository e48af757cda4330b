SELECT obs_id, zipcode, spec_uuid, bundle, normalized_size_units, price FROM bundled_observations
