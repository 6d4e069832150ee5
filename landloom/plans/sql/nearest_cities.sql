WITH distances AS (
    SELECT
        point_id,
        city_id,
        sin(radians(c.lat - f.lat) / 2) ^ 2
            + cos(radians(f.lat)) * cos(radians(c.lat)) * sin(radians(c.lon - f.lon) / 2) ^ 2 AS h,
        round(2 * 6371008.8 * asin(sqrt(least(h, 1))), 3) AS distance_m
    FROM located_fixes f, (SELECT * FROM city_points WHERE located) c
),
nearest AS (
    SELECT point_id, min({'distance_m': distance_m, 'city_id': city_id}, 3) AS three
    FROM distances
    GROUP BY point_id
)
SELECT
    point_id,
    generate_subscripts(three, 1)::INTEGER AS rank,
    unnest(three).city_id AS city_id,
    unnest(three).distance_m AS distance_m
FROM nearest
