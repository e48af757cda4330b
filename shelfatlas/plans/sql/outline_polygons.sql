SELECT stem, polygon_id, first(vertices ORDER BY ring_no) AS polygon, list(vertices ORDER BY ring_no)[2:] AS exclusions
FROM outline_rings
GROUP BY ALL
