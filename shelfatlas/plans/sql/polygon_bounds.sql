SELECT *, list_min([v.lon FOR v IN polygon]) AS min_lon, list_max([v.lon FOR v IN polygon]) AS max_lon,
       list_min([v.lat FOR v IN polygon]) AS min_lat, list_max([v.lat FOR v IN polygon]) AS max_lat
FROM boundary_polygons
