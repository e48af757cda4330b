-- row_id tells repeated rows apart.
SELECT row_number() OVER (ORDER BY obs_id) AS row_id, *
FROM (SELECT *, NUMBER(normalized_price) AS price FROM observations)
WHERE price IS NOT NULL
