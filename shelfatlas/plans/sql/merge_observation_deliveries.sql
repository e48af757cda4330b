WITH changes AS (
    SELECT * REPLACE (WHOLE_NUMBER(obs_id) AS obs_id, try_cast(received_at AS TIMESTAMP) AS received_at)
    FROM observation_csv_load
    WHERE NUMBER(normalized_price) IS NOT NULL
      AND regexp_full_match(received_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?')
), winners AS (
    SELECT *
    FROM changes
    WHERE obs_id IS NOT NULL AND received_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1
), applied AS (
    SELECT *
    FROM winners w
    WHERE NOT EXISTS (SELECT 1 FROM observations o WHERE o.obs_id = w.obs_id AND o.received_at >= w.received_at)
)
SELECT obs_id, if(obs_id IN (SELECT obs_id FROM observations), 'updated', 'inserted') AS merge_action,
       received_at, loc_lat, loc_long, normalized_price, normalized_size_units, spec_uuid
FROM applied
UNION
SELECT obs_id, 'kept', received_at, loc_lat, loc_long, normalized_price, normalized_size_units, spec_uuid
FROM observations ANTI JOIN applied USING (obs_id)
