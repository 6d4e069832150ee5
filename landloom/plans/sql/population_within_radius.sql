WITH neighbours AS (
    SELECT a.city_id, greatest(b.pop_max, 0) AS people
    FROM city_points a JOIN city_points b ON b.lat BETWEEN a.lat - 0.02 AND a.lat + 0.02
    WHERE b.located AND a.city_id != b.city_id
        AND sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
            <= sin(2000 / 6371008.8 / 2) ^ 2
)
SELECT city_id, count(people) AS n_neighbours, coalesce(sum(people), 0)::BIGINT AS neighbour_pop
FROM city_points LEFT JOIN neighbours USING (city_id)
WHERE located
GROUP BY city_id
