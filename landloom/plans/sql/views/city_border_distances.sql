-- From each located city to the boundary of each region whose box is within a degree of it.
SELECT
    city_id, id AS region_id, min(sqrt((east - along * dx) ^ 2 + (north - along * dy) ^ 2)) AS gap
FROM (
    SELECT
        city_id, id, x2 - x1 AS dx, y2 - y1 AS dy, lon - x1 AS east, lat - y1 AS north,
        least(greatest((east * dx + north * dy) / greatest(dx ^ 2 + dy ^ 2, 1e-300), 0), 1) AS along
    FROM city_points
    JOIN readable_shapes ON lon BETWEEN xmin - 1 AND xmax + 1 AND lat BETWEEN ymin - 1 AND ymax + 1
    JOIN shape_edges USING (layer, id)
    WHERE located AND layer = 'admin1'
)
GROUP BY ALL
