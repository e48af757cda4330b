WITH winners AS (
    SELECT place_id, zipcode
    FROM assigned_observations
    WHERE zipcode IS NOT NULL
    GROUP BY place_id, zipcode
    QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY count(*) DESC, zipcode) = 1
)
SELECT place_id, w.zipcode, count(*) FILTER (o.zipcode = w.zipcode) AS n_agreeing,
       count(*) FILTER (o.zipcode <> w.zipcode) AS n_elsewhere, count(*) FILTER (o.zipcode IS NULL) AS n_unplaced
FROM assigned_observations o LEFT JOIN winners w USING (place_id)
WHERE place_id IS NOT NULL
GROUP BY ALL
