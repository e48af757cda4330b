SELECT file_name, count(NUMBER(normalized_price)) AS n_accepted, count(*) FILTER (normalized_price = 'g') AS n_shifted,
       count(line_no) - n_accepted - n_shifted AS n_bad_price
FROM (SELECT DISTINCT file_name FROM observation_lines) LEFT JOIN observation_csv_load USING (file_name)
GROUP BY file_name
