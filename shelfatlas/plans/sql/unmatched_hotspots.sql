WITH RECURSIVE dense AS (
    SELECT floor(lon * 64)::BIGINT AS cell_x, floor(lat * 64)::BIGINT AS cell_y, count(*) AS n_rows
    FROM positioned_observations ANTI JOIN text_matches USING (row_id)
    WHERE on_globe
    GROUP BY ALL
    HAVING count(*) >= 3
), reached AS (
    SELECT cell_x, cell_y, [cell_x, cell_y] AS origin FROM dense
    UNION
    SELECT d.cell_x, d.cell_y, origin
    FROM reached r JOIN dense d ON abs(d.cell_x - r.cell_x) <= 1 AND abs(d.cell_y - r.cell_y) <= 1
    WHERE origin < [d.cell_x, d.cell_y]
)
SELECT cell_x, cell_y, n_rows, origin[1] AS hotspot_x, origin[2] AS hotspot_y,
       count(*) OVER (PARTITION BY origin) AS hotspot_cells,
       sum(n_rows) OVER (PARTITION BY origin)::BIGINT AS hotspot_rows
FROM dense JOIN (SELECT cell_x, cell_y, min(origin) AS origin FROM reached GROUP BY ALL) USING (cell_x, cell_y)
