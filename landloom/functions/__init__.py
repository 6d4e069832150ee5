"""Column expressions for points, geometries, projections, map tiles and text."""
