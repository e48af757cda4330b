WITH shapes AS (
    SELECT stem, polygon_id, zipcode, list_sort(list([least(a, b), greatest(a, b)])) AS edges
    FROM boundary_edges
    WHERE a != b
    GROUP BY stem, polygon_id, zipcode
), centres AS (
    SELECT WHOLE_NUMBER(name) AS zipcode, sum(centroid_lat * area_km2) / sum(area_km2) AS polygon_lat,
           sum(centroid_lon * area_km2) / sum(area_km2) AS polygon_lon
    FROM polygon_measures
    JOIN (SELECT DISTINCT ON (zipcode, edges) stem, polygon_id FROM shapes) USING (stem, polygon_id)
    WHERE area_km2 > 0
    GROUP BY 1
)
SELECT zipcode, latitude, longitude, polygon_lat, polygon_lon,
       2 * 6371 * asin(sqrt(sin(radians(polygon_lat - latitude) / 2) ^ 2 + cos(radians(polygon_lat))
           * cos(radians(latitude)) * sin(radians(polygon_lon - longitude) / 2) ^ 2)) AS offset_km
FROM zone_centroids LEFT JOIN centres USING (zipcode)
