-- From each vertex of a ring to the next, and from the last to the first.
SELECT stem, polygon_id, zipcode, ring_no, unnest(vertices) AS a, unnest(vertices[2:] || vertices[:1]) AS b
FROM boundary_rings
