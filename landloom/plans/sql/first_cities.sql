SELECT * FROM cities ORDER BY city_id LIMIT 200
