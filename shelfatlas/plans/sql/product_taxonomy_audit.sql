WITH mentions AS (
    SELECT uuid AS spec_uuid, bundle, true AS listed FROM taxonomy
    UNION ALL
    SELECT spec_uuid, NULL, false FROM observations
)
SELECT spec_uuid, count(*) FILTER (listed) AS n_taxonomy_rows, count(DISTINCT bundle) AS n_bundles,
       count(*) FILTER (NOT listed) AS n_observations,
       CASE WHEN n_taxonomy_rows = 0 THEN 'unknown' WHEN n_bundles = 0 THEN 'no_bundle'
            WHEN n_bundles > 1 THEN 'conflict'
            WHEN n_taxonomy_rows > 1 THEN 'repeated' WHEN n_observations = 0 THEN 'unobserved' ELSE 'ok' END AS status
FROM mentions
WHERE spec_uuid IS NOT NULL
GROUP BY spec_uuid
