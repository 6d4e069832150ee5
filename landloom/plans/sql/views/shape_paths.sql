-- The coordinates of each ring (dim 2), line (1) and set of points (0).
SELECT
    layer,
    id,
    CASE WHEN member LIKE '%POLYGON%' THEN 2 WHEN member LIKE '%LINE%' THEN 1 ELSE 0 END AS dim,
    [split_part(xy, ' ', 1)::DOUBLE FOR xy IN string_split(path, ', ')] AS xs,
    [split_part(xy, ' ', 2)::DOUBLE FOR xy IN string_split(path, ', ')] AS ys
FROM (
    SELECT *, unnest(regexp_extract_all(member, '\(([^(), ][^()]*)\)', 1)) AS path
    FROM (
        SELECT
            layer,
            id,
            unnest(regexp_extract_all(replace(wkt, 'EMPTY', ''), '[A-Z]+ \([^A-Z]*')) AS member
        FROM shape_texts
    )
)
