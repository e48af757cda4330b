WITH RECURSIVE dear AS (
    SELECT * FROM zone_price_index WHERE round(food_metric, 9) > 1
), links AS (
    SELECT unnest([zipcode_a, zipcode_b]) AS zipcode, unnest([zipcode_b, zipcode_a]) AS neighbour FROM zone_neighbours
), reached AS (
    SELECT bundle, zipcode, zipcode AS origin FROM dear
    UNION
    SELECT r.bundle, neighbour, origin
    FROM reached r JOIN links USING (zipcode) JOIN dear d ON d.bundle = r.bundle AND d.zipcode = neighbour
    WHERE origin < neighbour
)
SELECT bundle, zipcode, region_id, count(*) OVER region AS region_zones,
       sum(food_metric * n_prices) OVER region / sum(n_prices) OVER region AS region_food_metric
FROM dear JOIN (SELECT bundle, zipcode, min(origin) AS region_id FROM reached GROUP BY ALL) USING (bundle, zipcode)
WINDOW region AS (PARTITION BY bundle, region_id)
