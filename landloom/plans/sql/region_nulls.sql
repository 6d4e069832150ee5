SELECT count(*) - count(COLUMNS(*)) AS "nulls_\0"
FROM (
    SELECT admin, adm0_a3, name, name_en, iso_3166_2, adm1_code, gn_id, type, region, geonunit
    FROM admin1
)
