WITH nearest AS (
    SELECT city_id, min(region_id) AS region_id, min(gap) AS distance_deg
    FROM (
        SELECT * FROM city_border_distances
        QUALIFY gap <= min(gap) OVER (PARTITION BY city_id) + 1e-12
    )
    GROUP BY city_id
    HAVING distance_deg <= 0.25
)
SELECT city_id, region_id, distance_deg
FROM city_points LEFT JOIN nearest USING (city_id)
WHERE located AND city_id NOT IN (SELECT city_id FROM city_regions)
