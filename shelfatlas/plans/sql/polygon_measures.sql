WITH shifted AS (
    SELECT stem, polygon_id, ring_no, a.lon - min_lon AS x1, a.lat - min_lat AS y1, b.lon - min_lon AS x2,
           b.lat - min_lat AS y2
    FROM boundary_edges JOIN polygon_bounds USING (stem, polygon_id)
), rings AS (
    SELECT stem, polygon_id, ring_no, sum(x1 * y2 - x2 * y1) / 2 AS area, if(ring_no = 0, 1, -1) * abs(area) AS weight,
           sum((x1 + x2) * (x1 * y2 - x2 * y1)) / (6 * area) AS x,
           sum((y1 + y2) * (x1 * y2 - x2 * y1)) / (6 * area) AS y
    FROM shifted
    GROUP BY stem, polygon_id, ring_no
    HAVING abs(area) > 1e-14
), polygons AS (
    SELECT stem, polygon_id, sum(weight) AS net, sum(weight * x) / net AS x, sum(weight * y) / net AS y
    FROM rings
    GROUP BY stem, polygon_id
    HAVING net >= 1e-12
)
SELECT stem, polygon_id, name, min_lon, max_lon, min_lat, max_lat, min_lon + x AS centroid_lon,
       min_lat + y AS centroid_lat,
       coalesce(net * 111.195 ^ 2 * cos(radians(centroid_lat)), 0) AS area_km2
FROM polygon_bounds LEFT JOIN polygons USING (stem, polygon_id)
