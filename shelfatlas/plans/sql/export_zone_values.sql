SELECT printf('%05d', zipcode) AS zipcode, weighted_agi AS zone_value FROM bundle_scatter_points
