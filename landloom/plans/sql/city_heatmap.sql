WITH reached AS (
    SELECT
        greatest(pop_max, 0) AS people,
        (floor(lon * 32) + east)::INTEGER AS cell_x,
        (floor(lat * 32) + north)::INTEGER AS cell_y,
        sqrt(((cell_x + 0.5) / 32 - lon) ^ 2 + ((cell_y + 0.5) / 32 - lat) ^ 2) AS distance,
        (1 - (distance / 0.1) ^ 2) ^ 2 AS weight
    FROM (SELECT * FROM city_points WHERE located), range(-5, 6) e(east), range(-5, 6) n(north)
)
SELECT cell_x, cell_y, sum(weight) AS heat, sum(weight * people) AS pop_heat
FROM reached
WHERE distance < 0.1
GROUP BY ALL
HAVING heat >= 0.001
