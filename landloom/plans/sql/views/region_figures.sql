WITH coded AS (
    SELECT
        *,
        regexp_replace(ifnull(adm1_code, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS code
    FROM admin1
),
last_lines AS (SELECT * FROM figure_lines QUALIFY line_id = max(line_id) OVER (PARTITION BY code))
SELECT
    region_id, name, admin, code, line_id,
    coalesce(city_count, 0) AS city_count,
    coalesce(sum_pop_max, 0) AS sum_pop_max
FROM coded LEFT JOIN last_lines USING (code)
