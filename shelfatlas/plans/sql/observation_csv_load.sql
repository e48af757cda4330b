WITH records AS (
    SELECT l.file_name, l.line_no, CSV_FIELDS(l.line) AS fields, CSV_FIELDS(h.line) AS names
    FROM observation_lines l JOIN observation_lines h ON h.file_name = l.file_name AND h.line_no = 0
    WHERE l.line NOT IN (h.line, '')
)
SELECT file_name, line_no,
       nullif(fields[list_position(names, 'obs_id')], '') AS obs_id,
       nullif(fields[list_position(names, 'observed_at')], '') AS observed_at,
       nullif(fields[list_position(names, 'received_at')], '') AS received_at,
       nullif(fields[list_position(names, 'place_id')], '') AS place_id,
       nullif(fields[list_position(names, 'place_name')], '') AS place_name,
       nullif(fields[list_position(names, 'loc_lat')], '') AS loc_lat,
       nullif(fields[list_position(names, 'loc_long')], '') AS loc_long,
       nullif(fields[list_position(names, 'size')], '') AS size,
       nullif(fields[list_position(names, 'size_units')], '') AS size_units,
       nullif(fields[list_position(names, 'normalized_price')], '') AS normalized_price,
       nullif(fields[list_position(names, 'normalized_size_units')], '') AS normalized_size_units,
       nullif(fields[list_position(names, 'spec_uuid')], '') AS spec_uuid,
       nullif(fields[list_position(names, 'spec_product')], '') AS spec_product
FROM records
