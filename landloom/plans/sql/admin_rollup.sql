WITH pairs AS (SELECT * FROM city_regions JOIN admin1 USING (region_id) WHERE located),
once AS (
    SELECT 'group' AS level, admin, region, city_id, pop_max, count(*) AS n FROM pairs GROUP BY ALL
    UNION ALL SELECT 'country', admin, NULL, city_id, pop_max, count(*) FROM pairs GROUP BY ALL
    UNION ALL SELECT 'world', NULL, NULL, city_id, pop_max, count(*) FROM pairs GROUP BY ALL
    UNION ALL SELECT 'world', NULL, NULL, NULL, 0, 0
)
SELECT
    level,
    admin,
    region,
    sum(n)::BIGINT AS n_pairs,
    count(city_id) AS city_count,
    sum(coalesce(pop_max, 0))::BIGINT AS sum_pop_max
FROM once
GROUP BY ALL
