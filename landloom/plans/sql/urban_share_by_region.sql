WITH marked AS (
    SELECT
        region_id,
        greatest(pop_max, 0) AS people,
        city_id IN (
            SELECT point_id FROM covers WHERE source = 'cities' AND layer = 'urban_areas'
        ) AS urban
    FROM city_regions
    WHERE located
)
SELECT
    region_id,
    count(*) AS city_count,
    count(*) FILTER (urban) AS urban_cities,
    sum(people)::BIGINT AS population,
    sum(if(urban, people, 0))::BIGINT AS urban_population,
    urban_population / nullif(population, 0) AS urban_share
FROM marked
GROUP BY region_id
