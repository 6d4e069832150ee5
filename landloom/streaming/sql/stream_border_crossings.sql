WITH placed AS (
    SELECT point_id, device_id, observed_at, min(region_id) AS to_region_id
    FROM located_fixes LEFT JOIN fix_regions USING (point_id)
    WHERE NOT late AND device_id IS NOT NULL
    GROUP BY ALL
)
SELECT point_id, device_id, observed_at, lag(to_region_id) OVER trip AS from_region_id, to_region_id
FROM placed
WINDOW trip AS (PARTITION BY device_id ORDER BY observed_at, point_id)
QUALIFY row_number() OVER trip > 1 AND from_region_id IS DISTINCT FROM to_region_id
