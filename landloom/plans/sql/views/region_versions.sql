WITH states AS (
    SELECT region_id, change_id, changed_at, op, adm1_code, name, admin, geometry
    FROM admin1_changes
    WHERE op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY region_id, changed_at ORDER BY change_id DESC) = 1
    UNION ALL
    SELECT region_id, NULL, NULL, 'upsert', adm1_code, name, admin, geometry FROM admin1
)
SELECT
    *,
    if(change_id IS NULL, 'admin1', 'admin1_changes') AS layer,
    coalesce(change_id, region_id) AS id,
    changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY region_id ORDER BY changed_at NULLS FIRST) AS valid_to
FROM states
QUALIFY op = 'upsert'
