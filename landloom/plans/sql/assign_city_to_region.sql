WITH found AS (
    SELECT city_id, count(*) AS n, min(region_id) AS region_id
    FROM city_regions
    WHERE located
    GROUP BY city_id
)
SELECT
    city_id,
    CASE
        WHEN NOT located THEN 'unlocated' WHEN n = 1 THEN 'single' WHEN n > 1 THEN 'shared'
        ELSE 'outside'
    END AS status,
    coalesce(n, 0) AS n_regions,
    region_id,
    adm1_code
FROM city_points LEFT JOIN found USING (city_id) LEFT JOIN admin1 USING (region_id)
