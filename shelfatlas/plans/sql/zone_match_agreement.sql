SELECT zipcode, count(t.row_id) AS n_text, count(p.row_id) AS n_polygon, count(t.row_id + p.row_id) AS n_both,
       n_both / nullif(n_text, 0) AS match_precision, n_both / nullif(n_polygon, 0) AS match_recall
FROM assigned_observations t FULL JOIN polygon_matches p USING (row_id, zipcode)
WHERE zipcode IS NOT NULL
GROUP BY zipcode
