WITH inside_rings AS (
    SELECT row_id, stem, polygon_id, zipcode, ring_no
    FROM positioned_observations JOIN boundary_edges ON lat >= least(a.lat, b.lat) AND lat < greatest(a.lat, b.lat)
    WHERE lon < a.lon + (lat - a.lat) / (b.lat - a.lat) * (b.lon - a.lon)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
), inside_polygons AS (
    SELECT row_id, stem, polygon_id, zipcode FROM inside_rings GROUP BY ALL HAVING max(ring_no) = 0
)
SELECT row_id, min(zipcode) AS zipcode, count(DISTINCT zipcode) AS n_zones
FROM inside_polygons JOIN listed_zones USING (zipcode)
GROUP BY row_id
