SELECT
    city_id,
    city_regions.adm0_a3 AS declared_a3,
    arg_min(admin1.adm0_a3, region_id) AS found_a3,
    min(region_id) AS region_id
FROM city_regions JOIN admin1 USING (region_id)
WHERE located AND admin1.adm0_a3 IS NOT NULL
GROUP BY ALL
HAVING count(*) FILTER (city_regions.adm0_a3 = admin1.adm0_a3) = 0
