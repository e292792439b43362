"""Column-expression helpers: coordinate parsing, geohash cells and planar geometry."""
