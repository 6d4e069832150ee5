SELECT
    adm0_a3,
    count(*) AS n_rows,
    count(DISTINCT name) AS n_names,
    sum(coalesce(pop_max, 0))::BIGINT AS sum_pop_max,
    count(lon) AS n_points,
    min(lon) AS xmin, min(lat) AS ymin, max(lon) AS xmax, max(lat) AS ymax,
    'EPSG:4326' AS crs
FROM city_points
GROUP BY adm0_a3
