WITH rounded AS (
    SELECT bundle, round(weighted_agi, 4) AS x, round(food_metric, 9) AS y FROM zone_bundle_table
), ranked AS (
    SELECT bundle,
           rank() OVER (PARTITION BY bundle ORDER BY x) + (count(*) OVER (PARTITION BY bundle, x) - 1) / 2 AS rank_x,
           rank() OVER (PARTITION BY bundle ORDER BY y) + (count(*) OVER (PARTITION BY bundle, y) - 1) / 2 AS rank_y
    FROM rounded
)
SELECT bundle, count(*) AS n_zones, PEARSON(rank_x, rank_y) AS spearman_rho FROM ranked GROUP BY bundle
