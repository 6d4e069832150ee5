SELECT
    city_id,
    min(region_id) FILTER (valid_from IS NULL) AS old_region_id,
    min(region_id) FILTER (valid_to IS NULL) AS new_region_id
FROM city_points
JOIN covers ON source = 'cities' AND point_id = city_id
JOIN region_versions USING (layer, id)
WHERE located
GROUP BY city_id
HAVING old_region_id IS DISTINCT FROM new_region_id
