SELECT
    region_a,
    region_b,
    count(*) AS n_edges,
    sum(2 * 6371.0088 * asin(sqrt(
        sin(radians(y2 - y1) / 2) ^ 2
        + cos(radians(y1)) * cos(radians(y2)) * sin(radians(x2 - x1) / 2) ^ 2
    ))) AS border_km,
    coalesce(a.admin = b.admin, false) AS same_country
FROM region_borders JOIN admin1 a ON a.region_id = region_a JOIN admin1 b ON b.region_id = region_b
WHERE region_a < region_b
GROUP BY ALL
