"""tessera: match points of interest (stores) to the grid cells of a map on Spark.

The library turns raw coordinate text into typed points, builds closed
quadrilateral grids from corner text, tags rows with geohash cells, and joins
points to the grids that strictly contain them through a cell-keyed equi-join.
Everything is expressed with DataFrame operations and built-in column
functions so that Catalyst can prune, push down and plan the work.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
