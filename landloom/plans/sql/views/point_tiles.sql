-- The web-map tile of each located point at each zoom.
SELECT
    layer,
    id,
    zoom::INTEGER AS zoom,
    least(greatest(floor((lon + 180) / 360 * 2 ^ zoom), 0), 2 ^ zoom - 1)::INTEGER AS tile_x,
    least(
        greatest(floor((1 - asinh(tan(radians(lat))) / pi()) / 2 * 2 ^ zoom), 0), 2 ^ zoom - 1
    )::INTEGER AS tile_y
FROM (SELECT *, unnest(range(15)) AS zoom FROM finite_points WHERE located)
