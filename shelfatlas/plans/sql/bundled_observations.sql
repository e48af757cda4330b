SELECT o.*, bundle FROM assign_zone o JOIN taxonomy ON uuid = spec_uuid WHERE zipcode IS NOT NULL
