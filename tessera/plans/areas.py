"""Trade areas: connected groups of neighbouring grids that hold unusually many stores."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import index as idx
from tessera.operators import match, prepare
from tessera.operators.components import components
from tessera.plans import sqlparts as sp
from tessera.plans.mapquality import EDGE_TOLERANCE, grid_pairs
from tessera.sources import tables
from tessera.storage import ensure_checkpoint_dir

# A grid is busy from this many times the mean number of stores.
BUSY = 2


def stores_per_grid(stores: DataFrame, polys: DataFrame) -> DataFrame:
    """``grid_code`` and ``n_stores`` of every grid: the different stores strictly inside it, those in several grids in each."""
    found = match.pairs(prepare.points_from_struct(stores).select("poi_id", "_lon", "_lat"), idx.build_index(polys))
    counts = found.groupBy(F.col("_g.grid_code").alias("grid_code")).agg(F.count_distinct("poi_id").alias("n_stores"))
    return polys.select("grid_code").join(counts, "grid_code", "left").select(
        "grid_code", F.coalesce("n_stores", F.lit(0)).cast("bigint").alias("n_stores"))


def _share_edge(tolerance: float) -> Column:
    """Some edge of grid a and some edge of grid b have the same two ends, in either direction."""
    def meet(i: int, j: int) -> Column:
        dx, dy = F.col(f"a_x{i % 4}") - F.col(f"b_x{j % 4}"), F.col(f"a_y{i % 4}") - F.col(f"b_y{j % 4}")
        return F.sqrt(dx * dx + dy * dy) <= tolerance
    return reduce(or_, [(meet(i, j) & meet(i + 1, j + 1)) | (meet(i, j + 1) & meet(i + 1, j)) for i in range(4) for j in range(4)])


def neighbouring_grids(polys: DataFrame, tolerance: float = EDGE_TOLERANCE) -> DataFrame:
    """Pairs (a, b) of codes of grids that share an edge."""
    valid = idx.with_bbox(polys).where("corners_valid")
    return grid_pairs(valid, pad=tolerance).where(_share_edge(tolerance)).select(
        F.col("a_grid_code").alias("a"), F.col("b_grid_code").alias("b"))


def trade_areas(spark: SparkSession, base: str, busy: float = BUSY) -> DataFrame:
    """Every busy grid with its area: all busy grids it is linked with over shared edges, however long the chain.

    A grid is busy when it holds stores, and at least ``busy`` times as many as
    the mean grid, empty ones included.  An area is named by its smallest code.
    """
    ensure_checkpoint_dir(spark)
    polys = prepare.polygons_from_typed(tables.grid_shapes(spark, base))
    counts = stores_per_grid(tables.poi_points(spark, base), polys).checkpoint()
    total = counts.agg(F.count("*").alias("grids"), F.sum("n_stores").alias("stores")).first()
    chosen = counts.where((F.col("n_stores") > 0) & (F.col("n_stores") * total["grids"] >= F.lit(busy) * (total["stores"] or 0)))
    areas = components(neighbouring_grids(polys.join(chosen.select("grid_code"), "grid_code", "left_semi")))
    named = chosen.join(areas, chosen["grid_code"] == areas["node"], "left").select(
        "grid_code", "n_stores", F.coalesce("component", "grid_code").alias("area_code"))
    sizes = named.groupBy("area_code").agg(F.count("*").alias("area_grids"))
    return named.join(sizes, "area_code").select("grid_code", "n_stores", "area_code", "area_grids")


# ---------------------------------------------------------------- reference SQL

def _ends(i: int, j: int) -> str:
    return f"sqrt(pow(a.x{i % 4} - b.x{j % 4}, 2) + pow(a.y{i % 4} - b.y{j % 4}, 2)) <= {EDGE_TOLERANCE}"


_EDGE = " OR ".join(f"({_ends(i, j)} AND {_ends(i + 1, j + 1)}) OR ({_ends(i, j + 1)} AND {_ends(i + 1, j)})"
                    for i in range(4) for j in range(4))

# Brute force: every pair of busy grids is compared, and links are followed one by one.
TRADE_AREAS_SQL = f"""
WITH RECURSIVE {sp.TYPED_GRIDS_CTE},
pts AS (SELECT poi_id AS rid, location.lon AS px, location.lat AS py FROM poi_points),
{sp.pairs_cte('pts')},
n AS (SELECT s.grid_code, count(DISTINCT h.rid) AS n_stores FROM grid_shapes s LEFT JOIN hits h USING (grid_code) GROUP BY 1),
busy AS (SELECT * FROM n JOIN grids USING (grid_code)
         WHERE n_stores > 0 AND n_stores >= {BUSY} * (SELECT avg(n_stores) FROM n)),
link AS (SELECT a.grid_code AS a, b.grid_code AS b FROM busy a JOIN busy b ON a.grid_code <> b.grid_code AND ({_EDGE})),
reach AS (SELECT grid_code AS a, grid_code AS b FROM busy UNION SELECT r.a, l.b FROM reach r JOIN link l ON r.b = l.a)
SELECT grid_code, n_stores, min(reach.b) AS area_code, count(*) AS area_grids
FROM busy JOIN reach ON reach.a = grid_code GROUP BY grid_code, n_stores
"""
