SELECT cities.*, lon, lat, coalesce(located, false) AS located
FROM cities LEFT JOIN finite_points ON layer = 'cities' AND id = city_id
