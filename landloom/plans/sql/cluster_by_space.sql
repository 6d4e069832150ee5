SELECT city_id, name, pop_max, lon, lat
FROM city_points
WHERE lon > -141 AND lon < -52 AND lat > 41 AND lat < 84
