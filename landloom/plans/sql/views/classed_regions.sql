-- The classes and labels of two maps: that of the world and that of the home country.
WITH shown AS (
    SELECT 'world' AS extent, * FROM region_figures
    UNION ALL SELECT 'home', * FROM region_figures WHERE admin = 'Canada'
),
scales AS (
    SELECT
        extent,
        [
            v[1 + floor(p::DOUBLE * (len(v) - 1))::BIGINT] FOR p IN [0.2, 0.4, 0.6, 0.8, 0.95]
        ] AS breaks
    FROM (SELECT extent, list(city_count ORDER BY city_count) AS v FROM shown GROUP BY extent)
),
classed AS (
    SELECT
        *,
        len([b FOR b IN breaks IF b <= city_count])::INTEGER AS class_index,
        [format('{:,}', floor(b + 0.5)::BIGINT) FOR b IN breaks] AS printed
    FROM shown JOIN scales USING (extent)
)
SELECT
    extent,
    region_id,
    coalesce(nullif(name, ''), 'Unknown') AS display_name,
    city_count,
    sum_pop_max,
    class_index,
    ['#ccebc5', '#7bccc4', '#4eb3d3', '#2b8cbe', '#0868ac', '#084081'][class_index + 1] AS color,
    CASE class_index
        WHEN 0 THEN '< ' || printed[1]
        WHEN 5 THEN '≥ ' || printed[5]
        ELSE printed[class_index] || '–' || printed[class_index + 1]
    END AS legend,
    format('{:,}', floor(sum_pop_max + 0.5)::BIGINT) AS pop_label
FROM classed
