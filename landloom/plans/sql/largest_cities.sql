SELECT row_number() OVER (ORDER BY pop_max DESC, city_id)::INTEGER AS rank, city_id, name, pop_max
FROM cities
QUALIFY rank <= 50
