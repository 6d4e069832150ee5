SELECT city_points.*, id AS region_id
FROM city_points JOIN covers ON source = 'cities' AND layer = 'admin1' AND point_id = city_id
