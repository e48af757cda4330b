WITH deviations AS (
    SELECT *, food_metric - avg(food_metric) OVER (PARTITION BY bundle) AS d FROM zone_price_index
), bundles AS (
    SELECT bundle, count(*) AS n_zones, sum(d * d) AS squares, max(d) - min(d) AS span FROM deviations GROUP BY bundle
), pairs AS (
    SELECT a.bundle, count(*) AS n, sum(a.d * b.d) AS products
    FROM zone_neighbours
    JOIN deviations a ON a.zipcode = zipcode_a
    JOIN deviations b ON b.zipcode = zipcode_b AND b.bundle = a.bundle
    GROUP BY a.bundle
)
SELECT bundle, n_zones, coalesce(n, 0) AS n_pairs,
       CASE WHEN span >= 1e-9 THEN n_zones / n * products / squares END AS morans_i
FROM bundles LEFT JOIN pairs USING (bundle)
