SELECT city_changes.*, lon, lat, coalesce(located, false) AS located
FROM city_changes
LEFT JOIN finite_points ON layer = 'city_changes' AND id = change_id AND op = 'upsert'
WHERE op IN ('upsert', 'delete')
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY changed_at DESC, change_id DESC) = 1
