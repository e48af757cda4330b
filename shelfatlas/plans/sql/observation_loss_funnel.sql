WITH outcomes AS (
    SELECT CASE WHEN normalized_price = 'g' THEN 1
                WHEN NUMBER(normalized_price) IS NULL THEN 2
                WHEN loc_lat IS NULL OR loc_long IS NULL THEN 3
                WHEN obs_id IN (SELECT obs_id FROM assign_zone WHERE zipcode IS NULL) THEN 4
                WHEN NOT EXISTS (SELECT 1 FROM taxonomy WHERE uuid = spec_uuid) THEN 5
                WHEN NOT EXISTS (SELECT 1 FROM taxonomy WHERE uuid = spec_uuid AND bundle IS NOT NULL) THEN 6
                WHEN normalized_size_units IS NULL THEN 7
                WHEN obs_id NOT IN (SELECT obs_id FROM relative_prices) THEN 8
                WHEN obs_id NOT IN (SELECT obs_id FROM assign_zone JOIN zone_weighted_income USING (zipcode)) THEN 9
                ELSE 10 END AS step_no
    FROM observations
), steps AS (
    SELECT unnest(range(1, 11))::INTEGER AS step_no,
           unnest(['shifted', 'bad_price', 'no_coordinates', 'no_zone', 'unknown_product', 'no_bundle', 'no_unit',
                   'zero_mean', 'no_income', 'used']) AS outcome
)
SELECT s.step_no, outcome, count(o.step_no) AS n_rows,
       count(o.step_no) / (SELECT nullif(count(*), 0) FROM observations) AS share
FROM steps s LEFT JOIN outcomes o ON o.step_no = s.step_no
GROUP BY s.step_no, outcome
