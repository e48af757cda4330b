WITH stripped AS (
    SELECT stem, line_no, trim(regexp_replace(line, '^[\s\v]+|[\s\v]+$', '', 'g'), '"') AS text FROM boundary_name_lines
)
SELECT i.stem, i.text AS polygon_id, last(n.text ORDER BY i.line_no) AS name
FROM stripped i JOIN stripped n ON n.stem = i.stem AND n.line_no = i.line_no + 2
WHERE i.line_no % 6 = 0 AND i.text <> '0'
GROUP BY ALL
