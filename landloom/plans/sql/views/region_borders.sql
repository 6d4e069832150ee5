-- The edges that two regions share, listed from both sides.
WITH sides AS (
    SELECT DISTINCT id, least([x1, y1], [x2, y2]) AS p, greatest([x1, y1], [x2, y2]) AS q
    FROM shape_edges
    WHERE layer = 'admin1' AND dim = 2 AND (x1 != x2 OR y1 != y2)
)
SELECT a.id AS region_a, b.id AS region_b, p[1] AS x1, p[2] AS y1, q[1] AS x2, q[2] AS y2
FROM sides a JOIN sides b USING (p, q)
WHERE a.id != b.id
