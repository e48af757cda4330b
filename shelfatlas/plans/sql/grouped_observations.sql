SELECT o.*, bundle
FROM assigned_observations o JOIN taxonomy ON uuid = spec_uuid
WHERE zipcode IS NOT NULL AND bundle IS NOT NULL AND normalized_size_units IS NOT NULL
