WITH totals AS (
    SELECT
        admin AS admin_country,
        admin1.name AS admin1_name,
        adm1_code,
        count(*) AS city_count,
        sum(coalesce(pop_max, 0))::DOUBLE AS sum_pop_max
    FROM city_regions JOIN admin1 USING (region_id)
    GROUP BY ALL
)
SELECT
    row_number() OVER (
        ORDER BY city_count DESC, sum_pop_max DESC, adm1_code, admin_country, admin1_name
    )::INTEGER AS rank,
    *
FROM totals
QUALIFY rank <= 50
