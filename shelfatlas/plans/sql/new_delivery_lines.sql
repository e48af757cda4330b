SELECT file_name, line_no, line
FROM observation_lines l
WHERE NOT EXISTS (SELECT 1 FROM observation_lines e WHERE e.line = l.line AND e.file_name < l.file_name)
