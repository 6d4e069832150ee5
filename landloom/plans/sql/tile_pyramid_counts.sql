SELECT
    zoom,
    tile_x,
    tile_y,
    count(*) AS city_count,
    sum(coalesce(pop_max, 0))::BIGINT AS sum_pop_max,
    first(city_id ORDER BY coalesce(pop_max, 0) DESC, city_id) AS top_city_id
FROM cities JOIN point_tiles ON layer = 'cities' AND id = city_id
WHERE zoom <= 12
GROUP BY ALL
