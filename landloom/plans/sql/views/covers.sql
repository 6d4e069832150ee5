-- Each point with each shape that has it on an edge or encloses it an odd number of times.
WITH points AS (
    SELECT layer AS source, id AS point_id, lon, lat FROM finite_points
    UNION ALL SELECT 'swapped', id, lat, lon FROM finite_points WHERE layer = 'cities'
    UNION ALL SELECT 'fixes', point_id, lon, lat FROM located_fixes
),
level_edges AS (
    SELECT *, (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1) AS side
    FROM points
    JOIN readable_shapes ON lon BETWEEN xmin AND xmax AND lat BETWEEN ymin AND ymax
    JOIN shape_edges USING (layer, id)
    WHERE layer NOT LIKE 'cit%' AND lat BETWEEN least(y1, y2) AND greatest(y1, y2)
)
SELECT source, point_id, layer, id
FROM level_edges
GROUP BY ALL
HAVING bool_or(side = 0 AND lon BETWEEN least(x1, x2) AND greatest(x1, x2))
    OR count(*) FILTER (dim = 2 AND (y1 > lat) != (y2 > lat) AND (side > 0) = (y2 > y1)) % 2 = 1
