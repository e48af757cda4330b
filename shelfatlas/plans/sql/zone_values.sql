SELECT fields[1] AS zipcode, last(NUMBER(fields[2]) ORDER BY file_name, line_no) AS zone_value, count(*) AS n_lines
FROM (SELECT *, CSV_FIELDS(line) AS fields FROM zone_value_lines WHERE line_no > 0)
WHERE len(fields) = 2 AND fields[1] <> '' AND NUMBER(fields[2]) IS NOT NULL
GROUP BY 1
