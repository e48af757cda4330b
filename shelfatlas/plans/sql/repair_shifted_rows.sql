SELECT obs_id, concat(o.place_name, ',', o.loc_lat) AS place_name, o.loc_long AS loc_lat, o.size AS loc_long,
       o.size_units AS size, o.normalized_price AS size_units, o.normalized_size_units AS normalized_price,
       o.spec_uuid AS normalized_size_units, o.spec_product AS spec_uuid,
       (SELECT min(product) FROM taxonomy WHERE uuid = o.spec_product) AS spec_product
FROM observations o
WHERE NUMBER(o.normalized_size_units) IS NOT NULL AND NUMBER(o.normalized_price) IS NULL
