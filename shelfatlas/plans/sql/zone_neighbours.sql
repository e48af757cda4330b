WITH edges AS (
    SELECT DISTINCT zipcode, least(a, b) AS low, greatest(a, b) AS high FROM boundary_edges WHERE a <> b
)
SELECT p.zipcode AS zipcode_a, q.zipcode AS zipcode_b, count(*) AS n_shared_edges
FROM edges p JOIN edges q ON p.low = q.low AND p.high = q.high AND p.zipcode < q.zipcode
GROUP BY ALL
