SELECT file_name, line_no, f[2] AS state, WHOLE_NUMBER(f[3]) AS zipcode, NUMBER(f[5]) AS returns, NUMBER(f[12]) AS agi,
       zipcode IS NOT NULL AND returns IS NOT NULL AND agi IS NOT NULL AS usable
FROM (SELECT *, string_split(line, ',') AS f FROM income_lines WHERE NOT contains(line, 'A00100'))
