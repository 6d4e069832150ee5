WITH totals AS (
    SELECT
        adm0name, adm0_a3, count(*) AS city_count, sum(coalesce(pop_max, 0))::BIGINT AS sum_pop_max
    FROM cities
    GROUP BY ALL
)
SELECT
    row_number() OVER (
        ORDER BY city_count DESC, sum_pop_max DESC, adm0_a3, adm0name
    )::INTEGER AS rank,
    *
FROM totals
