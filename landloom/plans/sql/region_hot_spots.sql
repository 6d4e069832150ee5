WITH counted AS (
    SELECT id AS region_id, count(city_id) AS city_count
    FROM readable_shapes LEFT JOIN city_regions ON id = region_id
    WHERE layer = 'admin1' AND usable
    GROUP BY id
),
around AS (
    SELECT region_a AS region_id, count(*) AS k, sum(city_count)::BIGINT AS local_count
    FROM (
        SELECT region_a, region_b FROM region_borders
        UNION SELECT region_id, region_id FROM counted
    )
    JOIN counted ON region_id = region_b
    GROUP BY region_a
),
overall AS (SELECT count(*) AS n, avg(city_count) AS m, stddev_pop(city_count) AS s FROM counted)
SELECT
    region_id,
    city_count,
    k,
    local_count,
    if(s > 0 AND k < n, (local_count - k * m) / (s * sqrt(k * (n - k) / (n - 1))), NULL) AS z_score,
    CASE WHEN z_score >= 1.96 THEN 'hot' WHEN z_score <= -1.96 THEN 'cold' ELSE 'none' END AS spot
FROM counted JOIN around USING (region_id), overall
