SELECT obs_id, zipcode, spec_uuid, spec_product, normalized_size_units, price
FROM assigned_observations
WHERE zipcode IS NOT NULL
