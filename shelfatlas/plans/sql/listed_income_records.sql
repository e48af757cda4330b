SELECT * FROM state_income_records SEMI JOIN listed_zones USING (zipcode)
