WITH shown AS (
    SELECT *
    FROM cities JOIN point_tiles ON layer = 'cities' AND id = city_id
    QUALIFY 200 >= row_number() OVER (
        PARTITION BY zoom, tile_x, tile_y ORDER BY coalesce(pop_max, 0) DESC, city_id
    )
)
SELECT
    city_id, min(zoom) AS min_zoom, arg_min(tile_x, zoom) AS tile_x, arg_min(tile_y, zoom) AS tile_y
FROM city_points LEFT JOIN shown USING (city_id)
WHERE located
GROUP BY city_id
