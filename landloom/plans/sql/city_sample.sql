SELECT * FROM cities WHERE adm0_a3 = 'CAN' ORDER BY city_id LIMIT 200
