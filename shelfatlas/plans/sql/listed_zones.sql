SELECT DISTINCT WHOLE_NUMBER(field) AS zipcode
FROM (SELECT split_part(line, ',', 1) AS field FROM zone_lines WHERE NOT contains(line, 'zipcode'))
WHERE zipcode IS NOT NULL
