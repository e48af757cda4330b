SELECT DISTINCT obs_id, bundle, zipcode, spec_uuid, normalized_size_units, price
FROM assign_zone JOIN taxonomy ON uuid = spec_uuid
WHERE zipcode IS NOT NULL AND bundle IS NOT NULL
