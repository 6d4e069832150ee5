-- Every stored geometry as well-known text; null if it cannot be decoded.
SELECT layer, id, try(ST_AsText(ST_GeomFromWKB(geometry))) AS wkt
FROM (
    SELECT 'admin1' AS layer, region_id AS id, geometry FROM admin1
    UNION ALL SELECT 'urban_areas', urban_id, geometry FROM urban_areas
    UNION ALL SELECT 'cities', city_id, geometry FROM cities
    UNION ALL SELECT DISTINCT 'admin1_changes', change_id, geometry FROM admin1_changes
    UNION ALL SELECT DISTINCT 'city_changes', change_id, geometry FROM city_changes
)
