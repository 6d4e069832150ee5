SELECT * RENAME (geometry AS geom) FROM admin1
