WITH counted AS (
    SELECT region_id, admin, count(city_id) AS city_count
    FROM admin1 LEFT JOIN city_regions USING (region_id)
    GROUP BY ALL
),
scaled AS (
    SELECT
        *,
        [v[1 + floor(p::DOUBLE * (len(v) - 1))::BIGINT] FOR p IN [0.2, 0.4, 0.6, 0.8, 0.95]] AS cuts
    FROM (SELECT *, list_sort(list(city_count) OVER (PARTITION BY admin)) AS v FROM counted)
)
SELECT
    region_id,
    admin,
    city_count,
    array_to_string(cuts, ',') AS breaks,
    len([cut FOR cut IN cuts IF cut <= city_count])::INTEGER AS class_index,
    ['#ccebc5', '#7bccc4', '#4eb3d3', '#2b8cbe', '#0868ac', '#084081'][class_index + 1] AS color
FROM scaled
