SELECT bundle, count(DISTINCT uuid) AS n_products,
       (SELECT count(*) FROM zone_bundle_table z WHERE z.bundle = t.bundle) AS n_zones,
       bundle IN (SELECT bundle FROM zone_bundle_table) AS in_result
FROM taxonomy t
WHERE bundle IS NOT NULL
GROUP BY bundle
