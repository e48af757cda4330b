WITH placed AS (
    SELECT p.*, coalesce(state, '(unknown)') AS own_state, coalesce(city, '(unknown)') AS own_city
    FROM relative_prices p JOIN gazetteer g ON try_cast(g.zipcode AS BIGINT) = p.zipcode
), areas AS (
    SELECT *, unnest(['city', 'state', 'total']) AS area_level, unnest([own_state, own_state, '(all)']) AS state,
           unnest([own_city, '(all)', '(all)']) AS city
    FROM placed
)
SELECT bundle, area_level, state, city, count(*) AS n_prices, count(DISTINCT zipcode) AS n_zones,
       count(DISTINCT spec_uuid) AS n_products, avg(demeaned_price) AS food_metric
FROM areas
GROUP BY ALL
