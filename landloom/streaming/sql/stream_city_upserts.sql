SELECT
    city_id,
    change_id,
    changed_at,
    op = 'delete' AS deleted,
    if(deleted, NULL, name) AS name,
    if(deleted, NULL, adm0_a3) AS adm0_a3,
    if(deleted, NULL, pop_max) AS pop_max,
    lon,
    lat
FROM last_city_changes
