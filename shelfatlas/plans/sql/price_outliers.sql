WITH centred AS (
    SELECT obs_id, spec_uuid, normalized_size_units, price,
           median(price) OVER (PARTITION BY spec_uuid, normalized_size_units) AS median_price
    FROM clean_observations
    WHERE spec_uuid IS NOT NULL AND normalized_size_units IS NOT NULL
), spread AS (
    SELECT *, median(abs(price - median_price)) OVER (PARTITION BY spec_uuid, normalized_size_units) AS mad FROM centred
)
SELECT *, 0.6745 * (price - median_price) / mad AS score FROM spread WHERE mad <> 0 AND abs(score) > 3.5
