SELECT 'admin1' AS layer, count(*) AS n_rows FROM admin1
UNION ALL SELECT 'cities', count(*) FROM cities
UNION ALL SELECT 'pairs', count(*) FROM city_regions
