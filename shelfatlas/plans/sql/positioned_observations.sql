SELECT *, NUMBER(loc_long) AS lon, NUMBER(loc_lat) AS lat, abs(lon) <= 180 AND abs(lat) <= 90 AS on_globe
FROM priced_observations
