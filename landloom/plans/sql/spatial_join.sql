SELECT
    city_id,
    region_id,
    city_regions.name AS city_name,
    adm0name AS country,
    city_regions.adm0_a3 AS country_a3,
    pop_max,
    admin AS admin_country,
    admin1.name AS admin1_name,
    adm1_code
FROM city_regions JOIN admin1 USING (region_id)
