SELECT
    region_id,
    row_number() OVER (PARTITION BY region_id ORDER BY pop_max DESC, city_id)::INTEGER AS rank,
    city_id,
    name,
    pop_max,
    pop_max / sum(pop_max) OVER (PARTITION BY region_id) AS pop_share
FROM city_regions
WHERE located AND pop_max > 0
QUALIFY rank <= 3
