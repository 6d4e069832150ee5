WITH trimmed AS (
    SELECT
        line_id,
        regexp_replace(
            COLUMNS('adm1_code|city_count|sum_pop_max'),
            '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
        ) AS "\0"
    FROM region_metrics
),
parsed AS (
    SELECT
        line_id,
        adm1_code,
        try_cast(
            regexp_extract(
                COLUMNS('city_count|sum_pop_max'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
            ) AS DOUBLE
        ) AS "\0"
    FROM trimmed
)
SELECT
    coalesce(adm1_code, '') AS code,
    line_id,
    if(isfinite(city_count), city_count, 0) AS city_count,
    if(isfinite(sum_pop_max), sum_pop_max, 0) AS sum_pop_max
FROM parsed
