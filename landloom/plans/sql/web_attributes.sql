SELECT region_id, name, adm1_code, admin, adm0_a3, geometry FROM admin1
