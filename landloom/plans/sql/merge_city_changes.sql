SELECT city_id, name, adm0_a3, pop_max, lon, lat, change_id AS last_change_id
FROM last_city_changes
WHERE op = 'upsert'
UNION ALL
SELECT city_id, name, adm0_a3, pop_max, lon, lat, NULL
FROM city_points ANTI JOIN last_city_changes USING (city_id)
