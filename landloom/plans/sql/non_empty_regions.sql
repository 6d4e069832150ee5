SELECT region_id, adm1_code, n_positions
FROM admin1 LEFT JOIN readable_shapes ON layer = 'admin1' AND id = region_id
WHERE n_positions IS DISTINCT FROM 0
