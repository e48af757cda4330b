WITH months AS (
    SELECT place_id, spec_uuid, normalized_size_units, date_trunc('month', observed_at)::DATE AS month_start,
           geomean(price) AS price
    FROM priced_observations
    WHERE price > 0
    GROUP BY ALL
), changes AS (
    SELECT bundle, later.month_start, count(*) AS n_shelves, geomean(later.price / earlier.price) AS price_change
    FROM months later
    JOIN months earlier USING (place_id, spec_uuid, normalized_size_units)
    JOIN (SELECT DISTINCT uuid, bundle FROM taxonomy) ON uuid = spec_uuid
    WHERE later.month_start = earlier.month_start + INTERVAL 1 MONTH AND bundle IS NOT NULL
    GROUP BY ALL
), chains AS (
    SELECT *, date_diff('month', DATE '2000-01-01', month_start)
                  - row_number() OVER (PARTITION BY bundle ORDER BY month_start) AS chain
    FROM changes
)
SELECT * EXCLUDE (chain), (min(month_start) OVER so_far - INTERVAL 1 MONTH)::DATE AS base_month,
       product(price_change) OVER so_far AS price_level
FROM chains
WINDOW so_far AS (PARTITION BY bundle, chain ORDER BY month_start)
