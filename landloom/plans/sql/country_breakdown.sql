WITH totals AS (
    SELECT
        admin1.name AS province,
        adm1_code,
        count(*) AS city_count,
        sum(coalesce(pop_max, 0))::DOUBLE AS sum_pop_max
    FROM city_regions JOIN admin1 USING (region_id)
    WHERE admin = 'Canada'
    GROUP BY ALL
)
SELECT
    row_number() OVER (
        ORDER BY city_count DESC, sum_pop_max DESC, adm1_code, province
    )::INTEGER AS rank,
    *
FROM totals
