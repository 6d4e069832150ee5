SELECT city_id, city_points.lat AS lon, city_points.lon AS lat, min(region_id) AS region_id
FROM city_points
JOIN covers ON source IN ('cities', 'swapped') AND layer = 'admin1' AND point_id = city_id
JOIN admin1 ON id = region_id AND admin1.adm0_a3 = city_points.adm0_a3
GROUP BY ALL
HAVING bool_and(source = 'swapped')
