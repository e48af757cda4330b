SELECT *, avg(price) OVER (PARTITION BY bundle, normalized_size_units) AS avg_nprice
FROM observation_bundles
WHERE bundle IS NOT NULL AND normalized_size_units IS NOT NULL
