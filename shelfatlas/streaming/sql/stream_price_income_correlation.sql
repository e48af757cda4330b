SELECT * FROM price_income_correlation
