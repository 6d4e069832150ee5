SELECT
    layer,
    id AS feature_id,
    [
        name FOR name IN [
            'Point', 'LineString', 'Polygon',
            'MultiPoint', 'MultiLineString', 'MultiPolygon', 'GeometryCollection'
        ] IF upper(name) = readable_shapes.kind
    ][1] AS kind,
    n_rings,
    n_positions,
    if(usable, xmin, NULL) AS xmin,
    if(usable, ymin, NULL) AS ymin,
    if(usable, xmax, NULL) AS xmax,
    if(usable, ymax, NULL) AS ymax
FROM shape_texts LEFT JOIN readable_shapes USING (layer, id)
WHERE layer IN ('admin1', 'cities')
