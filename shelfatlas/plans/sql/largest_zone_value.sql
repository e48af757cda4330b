SELECT max(zone_value) AS max_value FROM zone_values
