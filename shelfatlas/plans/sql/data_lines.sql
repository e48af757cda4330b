SELECT *
FROM (SELECT 'income_lines' AS source_table, * FROM income_lines UNION ALL SELECT 'zone_lines', * FROM zone_lines)
ANTI JOIN header_lines USING (source_table, line)
