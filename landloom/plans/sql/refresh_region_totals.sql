WITH entries AS (
    SELECT
        region_id,
        pop_max,
        true AS was,
        city_id NOT IN (SELECT city_id FROM last_city_changes) AS stays
    FROM city_regions
    WHERE located
    UNION ALL
    SELECT id, pop_max, false, true
    FROM last_city_changes
    JOIN covers ON source = 'city_changes' AND layer = 'admin1' AND point_id = change_id
    WHERE located
)
SELECT
    region_id,
    count(*) FILTER (was) AS old_count,
    coalesce(sum(pop_max) FILTER (was), 0)::BIGINT AS old_pop,
    count(*) FILTER (stays) AS new_count,
    coalesce(sum(pop_max) FILTER (stays), 0)::BIGINT AS new_pop
FROM admin1 LEFT JOIN entries USING (region_id)
GROUP BY region_id
