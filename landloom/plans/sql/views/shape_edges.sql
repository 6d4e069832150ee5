-- The boundary of each usable shape. A point is an edge without length.
SELECT layer, id, dim, xs[i] AS x1, ys[i] AS y1, xs[i + sign(dim)] AS x2, ys[i + sign(dim)] AS y2
FROM (SELECT *, unnest(generate_series(1, len(xs) - sign(dim))) AS i FROM shape_paths)
JOIN readable_shapes USING (layer, id)
WHERE usable
