WITH vectors AS (
    SELECT
        adm0_a3,
        pop_max,
        cos(radians(lat)) * cos(radians(lon)) AS x,
        cos(radians(lat)) * sin(radians(lon)) AS y,
        sin(radians(lat)) AS z
    FROM city_points
    WHERE located AND pop_max > 0
),
centred AS (
    SELECT
        *,
        sum(pop_max * x) OVER country / sum(pop_max) OVER country AS cx,
        sum(pop_max * y) OVER country / sum(pop_max) OVER country AS cy,
        sum(pop_max * z) OVER country / sum(pop_max) OVER country AS cz,
        sqrt(cx ^ 2 + cy ^ 2 + cz ^ 2) AS norm,
        sqrt((x - cx / norm) ^ 2 + (y - cy / norm) ^ 2 + (z - cz / norm) ^ 2) AS chord
    FROM vectors
    WINDOW country AS (PARTITION BY adm0_a3)
),
countries AS (
    SELECT
        adm0_a3,
        count(*) AS n_cities,
        sum(pop_max)::BIGINT AS population,
        min(norm) >= 1e-9 AS defined,
        min(degrees(atan2(cy, cx))) AS east,
        min(degrees(atan2(cz, sqrt(cx ^ 2 + cy ^ 2)))) AS north,
        sum(2 * asin(least(chord / 2, 1)) * 6371.0088 * pop_max) / sum(pop_max) AS km
    FROM centred
    GROUP BY adm0_a3
)
SELECT
    adm0_a3,
    n_cities,
    population,
    if(defined, if(abs(north) >= 90 - 1e-6, 0, east), NULL) AS lon,
    if(defined, north, NULL) AS lat,
    if(defined, if(km < 0.001, 0, km), NULL) AS mean_distance_km
FROM countries
