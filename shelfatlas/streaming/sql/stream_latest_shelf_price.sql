SELECT place_id, spec_uuid, normalized_size_units, obs_id, observed_at, price
FROM priced_observations
WHERE place_id IS NOT NULL AND spec_uuid IS NOT NULL AND normalized_size_units IS NOT NULL AND observed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY place_id, spec_uuid, normalized_size_units
      ORDER BY observed_at DESC, obs_id DESC) = 1
