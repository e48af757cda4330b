WITH checked AS (
    SELECT 'income_lines' AS source_table, file_name, line_no, line,
           CASE WHEN len(string_split(line, ',')) < 12 THEN 'field_count'
                WHEN zipcode IS NULL THEN 'bad_zip'
                WHEN NOT usable THEN 'bad_number' END AS reason
    FROM income_lines JOIN income_records USING (file_name, line_no)
    UNION ALL
    SELECT 'zone_lines', file_name, line_no, line, CASE WHEN WHOLE_NUMBER(field) IS NULL THEN 'bad_zip' END
    FROM (SELECT *, split_part(line, ',', 1) AS field FROM zone_lines WHERE NOT contains(line, 'zipcode'))
    UNION ALL
    SELECT 'zone_value_lines', file_name, line_no, line,
           CASE WHEN len(fields) <> 2 THEN 'field_count'
                WHEN fields[1] = '' THEN 'bad_zip'
                WHEN NUMBER(fields[2]) IS NULL THEN 'bad_number' END
    FROM (SELECT *, CSV_FIELDS(line) AS fields FROM zone_value_lines WHERE line_no > 0)
)
SELECT * REPLACE (if(regexp_full_match(line, '[\s\v]*'), 'blank', reason) AS reason)
FROM checked
WHERE reason IS NOT NULL
