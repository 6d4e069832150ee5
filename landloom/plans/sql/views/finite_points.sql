SELECT layer, id, xmin AS lon, ymin AS lat, abs(xmin) <= 180 AND abs(ymin) <= 90 AS located
FROM readable_shapes
WHERE kind = 'POINT' AND usable
