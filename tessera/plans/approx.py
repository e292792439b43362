"""Sketch-style summaries: distinct cells, load quantiles and hot cells.

Distinct counting uses HyperLogLog++ (``approx_count_distinct``) and quantiles
use Spark's mergeable quantile summaries (``percentile_approx``); both are
partial aggregates, so they cost one pass and a tiny shuffle at any scale.
Hot cells are found exactly, because per-cell counts are themselves a small,
partially aggregated table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import geohash as gh
from tessera.operators import match, prepare
from tessera.plans import sqlparts as sp
from tessera.plans.common import raw_grid_index, write_table
from tessera.sources import tables

CELL_BITS = 30
QUANTILES = (0.5, 0.9, 0.99)
# Relative standard deviation of the distinct-count sketch; 1% keeps the
# estimate well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most 1/accuracy of n.
QUANTILE_ACCURACY = 10_000
HOT_SHARE = 0.01


def _keyed_points(spark: SparkSession, base: str) -> DataFrame:
    pts = prepare.points_from_text(tables.poi_info(spark, base), reason=None).where(F.col("_lon").isNotNull())
    return gh.with_cell_key(pts.select("_lon", "_lat"), "_lon", "_lat", CELL_BITS)


def approx_distinct_cells(spark: SparkSession, base: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of 6-character cells holding valid store locations, and the exact valid row count."""
    keyed = _keyed_points(spark, base)
    return keyed.agg(F.approx_count_distinct("_cell", rsd).cast("double").alias("n_cells"),
                     F.count("*").cast("bigint").alias("n_valid_rows"))


def grid_loads(spark: SparkSession, base: str) -> DataFrame:
    """Store rows whose smallest containing grid is each grid of the map (0 when none)."""
    pts = prepare.points_from_text(tables.poi_info(spark, base).select("location"), reason=None)
    coded = match.assign_first(pts, raw_grid_index(spark, base), empty=None).where(F.col("grid_code").isNotNull())
    loads = coded.groupBy("grid_code").agg(F.count("*").alias("load"))
    grids = tables.grid_info(spark, base).select("grid_code")
    return grids.join(loads, "grid_code", "left").select(
        "grid_code", F.coalesce("load", F.lit(0)).cast("bigint").alias("load"))


def approx_grid_load_quantiles(spark: SparkSession, base: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of store rows per grid, within 1/accuracy rank error."""
    loads = grid_loads(spark, base)
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    est = loads.agg(F.percentile_approx("load", qs, accuracy).alias("v"))
    pairs = F.arrays_zip(qs.alias("q"), F.col("v").alias("load"))
    return est.select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("load").cast("bigint"))


def approx_hot_cells(spark: SparkSession, base: str, min_share: float = HOT_SHARE) -> DataFrame:
    """6-character cells holding at least ``min_share`` of the valid store rows, with their share."""
    counts = write_table(_keyed_points(spark, base).groupBy("_cell").agg(F.count("*").alias("n")), spark, "cell_counts")
    total = counts.agg(F.sum("n")).first()[0] or 1
    share = F.col("n") / F.lit(float(total))
    return counts.where(share >= min_share).select(
        gh.key_to_text(F.col("_cell"), CELL_BITS).alias("geohash"), share.cast("double").alias("share"))


# ---------------------------------------------------------------- reference SQL

_PTS = f"""
pts AS (SELECT row_number() OVER () AS rid, s.*, {sp.lon('s.location')} AS px, {sp.lat('s.location')} AS py
        FROM poi_info s)"""

# Exact shares of cells with at least one percent of the valid rows.
APPROX_HOT_CELLS_SQL = f"""
WITH {_PTS},
c AS (SELECT {sp.geohash_sql('px', 'py', 30)} AS geohash FROM pts WHERE px IS NOT NULL),
n AS (SELECT geohash, count(*) AS k FROM c GROUP BY geohash)
SELECT geohash, k / (SELECT count(*) FROM c) AS share FROM n WHERE k / (SELECT count(*) FROM c) >= {HOT_SHARE}
"""

# Exact distinct cells (the job's estimate must lie within 5% of it) and valid rows.
DISTINCT_CELLS_EXACT_SQL = f"""
WITH {_PTS}
SELECT CAST(count(DISTINCT {sp.geohash_sql('px', 'py', 30)}) AS DOUBLE) AS n_cells,
       count(px) AS n_valid_rows
FROM pts
"""

# Exact loads per grid, for checking the quantile estimate's rank error.
GRID_LOADS_SQL = f"""
WITH {sp.RAW_GRIDS_CTE}, {_PTS}, {sp.pairs_cte('pts')},
best AS (SELECT rid, min(grid_code) AS grid_code FROM hits GROUP BY rid),
l AS (SELECT grid_code, count(*) AS load FROM best GROUP BY grid_code)
SELECT gi.grid_code, coalesce(l.load, 0) AS load FROM grid_info gi LEFT JOIN l USING (grid_code)
"""
