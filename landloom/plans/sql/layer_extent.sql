SELECT
    if(grouping(admin) = 0, 'country', 'layer') AS level,
    admin,
    count(*) AS n_shapes,
    min(xmin) AS xmin, min(ymin) AS ymin, max(xmax) AS xmax, max(ymax) AS ymax
FROM admin1 JOIN readable_shapes ON layer = 'admin1' AND id = region_id AND usable
GROUP BY ROLLUP (admin)
