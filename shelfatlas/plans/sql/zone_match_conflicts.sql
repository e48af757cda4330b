SELECT w.zipcode AS winner_zipcode, l.zipcode AS loser_zipcode, count(*) AS n_rows,
       w.lat_token = l.lat_token AND w.lon_token = l.lon_token AS same_tokens
FROM assigned_observations o
JOIN text_matches m ON m.row_id = o.row_id AND m.zipcode <> o.zipcode
JOIN zone_centroids w ON w.zipcode = o.zipcode
JOIN zone_centroids l ON l.zipcode = m.zipcode
GROUP BY ALL
