SELECT place_id, spec_uuid, observed_at, count(DISTINCT obs_id) AS n_ids, min(obs_id) AS first_obs_id,
       min(price) AS min_price, max(price) AS max_price
FROM priced_observations
WHERE place_id IS NOT NULL AND spec_uuid IS NOT NULL AND observed_at IS NOT NULL
GROUP BY ALL
HAVING n_ids > 1
