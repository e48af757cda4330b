-- Every ring of the outline files, named or not, with its vertices in order.
WITH split AS (
    SELECT stem, line_no, regexp_extract_all(line, '[^\s\v]+') AS f FROM boundary_ring_lines
), opened AS (
    SELECT *, max(CASE WHEN len(f) = 3 THEN line_no END) OVER (PARTITION BY stem ORDER BY line_no) AS opened_at
         FROM split
), final_openings AS (
    SELECT stem, f[1] AS polygon_id, max(line_no) AS opened_at FROM split WHERE len(f) = 3 GROUP BY ALL
), numbered AS (
    SELECT stem, polygon_id, line_no, if(len(f) = 3, NULL, NUMBER(f[1])) AS lon, NUMBER(f[2]) AS lat,
           count(*) FILTER (f = ['-99999']) OVER (PARTITION BY stem, polygon_id ORDER BY line_no)::INTEGER AS ring_no
    FROM opened JOIN final_openings USING (stem, opened_at)
)
SELECT stem, polygon_id, ring_no,
       coalesce(list({'lon': lon, 'lat': lat}
             ORDER BY line_no) FILTER (lon IS NOT NULL AND lat IS NOT NULL), []) AS vertices
FROM numbered
GROUP BY ALL
