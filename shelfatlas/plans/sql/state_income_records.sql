SELECT * EXCLUDE (usable) FROM income_records WHERE usable AND state = 'CA'
