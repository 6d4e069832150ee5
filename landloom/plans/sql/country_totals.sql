SELECT adm0name, adm0_a3, count(*) AS city_count, sum(coalesce(pop_max, 0))::BIGINT AS sum_pop_max
FROM cities
GROUP BY ALL
