-- Coordinates are compared as whole billionths of a degree, which makes the test for a crossing exact.
WITH edges AS (
    SELECT stem, polygon_id, ring_no, (a.lon * 1e9)::HUGEINT AS x1, (a.lat * 1e9)::HUGEINT AS y1,
           (b.lon * 1e9)::HUGEINT AS x2, (b.lat * 1e9)::HUGEINT AS y2
    FROM boundary_edges
), crossing AS (
    SELECT DISTINCT stem, polygon_id, ring_no
    FROM edges p JOIN edges q USING (stem, polygon_id, ring_no)
    WHERE sign((p.x2 - p.x1) * (q.y1 - p.y1) - (p.y2 - p.y1) * (q.x1 - p.x1))
        * sign((p.x2 - p.x1) * (q.y2 - p.y1) - (p.y2 - p.y1) * (q.x2 - p.x1)) < 0
      AND sign((q.x2 - q.x1) * (p.y1 - q.y1) - (q.y2 - q.y1) * (p.x1 - q.x1))
        * sign((q.x2 - q.x1) * (p.y2 - q.y1) - (q.y2 - q.y1) * (p.x2 - q.x1)) < 0
), faults AS (
    SELECT *, 'too_few_vertices' AS fault FROM boundary_rings WHERE list_unique(vertices) < 3
    UNION ALL
    SELECT *, 'unclosed' FROM boundary_rings WHERE list_unique(vertices) >= 3 AND vertices[1] <> vertices[-1]
    UNION ALL
    SELECT *, 'self_crossing' FROM boundary_rings SEMI JOIN crossing USING (stem, polygon_id, ring_no)
)
SELECT stem, polygon_id, ring_no, fault, len(vertices) AS n_vertices FROM faults
