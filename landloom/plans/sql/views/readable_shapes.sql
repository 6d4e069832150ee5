-- The shapes without an open or short ring. Usable ones are neither empty nor infinite.
SELECT
    layer,
    id,
    split_part(any_value(wkt), ' ', 1) AS kind,
    count(*) FILTER (dim = 2)::INTEGER AS n_rings,
    coalesce(sum(len(xs)), 0)::INTEGER AS n_positions,
    coalesce(bool_and(list_bool_and([isfinite(v) FOR v IN xs || ys])), false) AS usable,
    min(list_min(xs)) AS xmin,
    min(list_min(ys)) AS ymin,
    max(list_max(xs)) AS xmax,
    max(list_max(ys)) AS ymax
FROM shape_texts LEFT JOIN shape_paths USING (layer, id)
WHERE wkt IS NOT NULL
GROUP BY layer, id
HAVING count(*) FILTER (dim = 2 AND (len(xs) < 4 OR xs[1] != xs[-1] OR ys[1] != ys[-1])) = 0
