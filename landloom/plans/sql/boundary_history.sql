SELECT
    region_id,
    row_number() OVER (PARTITION BY region_id ORDER BY valid_from NULLS FIRST)::INTEGER AS version,
    change_id,
    valid_from,
    valid_to,
    valid_to IS NULL AS is_current,
    adm1_code, name, admin, geometry
FROM region_versions
