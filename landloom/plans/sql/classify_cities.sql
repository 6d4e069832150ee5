WITH valued AS (SELECT *, coalesce(pop_max, 0) AS people FROM cities),
scale AS (
    SELECT
        [v[1 + floor(p::DOUBLE * (len(v) - 1))::BIGINT] FOR p IN [0.2, 0.4, 0.6, 0.8, 0.95]] AS cuts
    FROM (SELECT list(people ORDER BY people) AS v FROM valued)
)
SELECT
    city_id,
    coalesce(nullif(name, ''), 'City') AS display_name,
    format('{:,}', people) AS pop_label,
    len(passed)::INTEGER AS class_index,
    passed[-1] AS class_floor,
    ['#ccebc5', '#7bccc4', '#4eb3d3', '#2b8cbe', '#0868ac', '#084081'][len(passed) + 1] AS color
FROM (SELECT *, [cut FOR cut IN cuts IF cut <= people] AS passed FROM valued, scale)
