SELECT 'income_lines' AS source_table, * FROM income_lines WHERE contains(line, 'A00100')
UNION ALL
SELECT 'zone_lines', * FROM zone_lines WHERE contains(line, 'zipcode')
