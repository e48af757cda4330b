SELECT *
FROM priced_observations
LEFT JOIN (SELECT row_id, min(zipcode) AS zipcode FROM text_matches GROUP BY row_id) USING (row_id)
