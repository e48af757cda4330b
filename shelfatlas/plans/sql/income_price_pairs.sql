SELECT obs_id, zipcode, bundle, returns, agi, agi * returns AS agi_x_returns, demeaned_price
FROM income_records JOIN relative_prices USING (zipcode)
WHERE usable AND state = 'CA'
