WITH stale AS (
    SELECT city_id, unnest(['cities', 'city_changes']) AS layer, unnest([city_id, change_id]) AS id
    FROM last_city_changes later LEFT JOIN city_points earlier USING (city_id)
    WHERE if(earlier.located, (earlier.lon, earlier.lat, earlier.name, earlier.pop_max), NULL)
        IS DISTINCT FROM if(later.located, (later.lon, later.lat, later.name, later.pop_max), NULL)
)
SELECT zoom, tile_x, tile_y, count(DISTINCT city_id) AS n_cities
FROM stale JOIN point_tiles USING (layer, id)
WHERE zoom <= 12
    AND (layer = 'cities' OR id IN (SELECT change_id FROM last_city_changes WHERE located))
GROUP BY ALL
