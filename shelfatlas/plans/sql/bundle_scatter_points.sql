SELECT zipcode, weighted_agi, food_metric FROM zone_bundle_table WHERE bundle = 'vegetables'
