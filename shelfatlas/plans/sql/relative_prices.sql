SELECT obs_id, zipcode, spec_uuid, bundle, normalized_size_units, price, avg_nprice,
       price / avg_nprice AS demeaned_price
FROM grouped_observations JOIN bundle_unit_mean_price USING (bundle, normalized_size_units)
WHERE avg_nprice <> 0
