SELECT *
FROM (SELECT spec_uuid, count(*) AS n_estimate, sum(count(*)) OVER ()::BIGINT AS n_total
      FROM observations WHERE spec_uuid IS NOT NULL GROUP BY spec_uuid)
WHERE n_estimate * 200 >= n_total
