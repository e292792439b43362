"""Repair of the grid map's seams: corners that mean the same place become equal.

Neighbouring grids record their shared corners a few millionths of a degree
apart, which leaves slivers that belong to no grid or to two.  Corners closer
than a tolerance are linked, and all corners linked directly or through others
move to their mean position.  Only different positions are compared, each with
those in its own small cell and the cells around it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.components import components
from tessera.operators.prepare import TYPED_CORNERS
from tessera.plans.common import write_table
from tessera.sources import tables
from tessera.storage import ensure_checkpoint_dir

CORNER_TOLERANCE = 1e-5
DECIMALS = 9
# A cell and half of the cells around it: each pair of neighbouring cells meets once.
AHEAD = [(0, 0), (0, 1), (1, -1), (1, 0), (1, 1)]


def close_positions(positions: DataFrame, tolerance: float = CORNER_TOLERANCE) -> DataFrame:
    """Pairs (a, b) of different positions ``p`` (struct of lon and lat) at most ``tolerance`` apart."""
    side = tolerance * 1.001  # so that rounding never puts close positions two cells apart
    placed = positions.select("p", F.floor(F.col("p.lon") / side).alias("cx"), F.floor(F.col("p.lat") / side).alias("cy"))
    ahead = F.inline(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in AHEAD]))
    probes = placed.select(F.col("p").alias("a"), "cx", "cy", ahead).select(
        "a", (F.col("cx") + F.col("i")).alias("cx"), (F.col("cy") + F.col("j")).alias("cy"),
        ((F.col("i") == 0) & (F.col("j") == 0)).alias("same"))
    dx, dy = F.col("a.lon") - F.col("b.lon"), F.col("a.lat") - F.col("b.lat")
    return (probes.join(placed.withColumnRenamed("p", "b"), ["cx", "cy"])
            .where((~F.col("same") | (F.col("a") < F.col("b"))) & (F.sqrt(dx * dx + dy * dy) <= tolerance))
            .select("a", "b"))


def moved_corners(grids: DataFrame, tolerance: float = CORNER_TOLERANCE) -> DataFrame:
    """``position`` and where it moves (``lat``, ``lon``), for every corner position linked to another one."""
    ensure_checkpoint_dir(grids.sparkSession)
    corners = F.explode(F.array(*[F.struct(F.col(f"{c}.lon").alias("lon"), F.col(f"{c}.lat").alias("lat")) for c in TYPED_CORNERS]))
    positions = grids.select(corners.alias("p")).where("p.lon is not null and p.lat is not null").distinct().checkpoint()
    groups = components(close_positions(positions, tolerance))

    def mean(axis: str):
        # Exact sums, so that the order of rows can't change the last digit.
        total = F.sum(F.col(f"node.{axis}").cast("decimal(28,14)")).cast("double")
        return F.round(total / F.count("*"), DECIMALS).alias(axis)

    means = groups.groupBy("component").agg(mean("lat"), mean("lon"))
    return groups.join(means, "component").select(F.col("node").alias("position"), "lat", "lon")


def seamless_grids(grids: DataFrame, tolerance: float = CORNER_TOLERANCE) -> DataFrame:
    """The typed grids with linked corners moved together; all other columns and corners stay as they are."""
    moved = moved_corners(grids, tolerance).checkpoint()  # joined once per corner
    out = grids
    for corner in TYPED_CORNERS:
        target = moved.select(F.col("position").alias("_from"), F.struct("lat", "lon").alias("_to"))
        here = F.struct(F.col(f"{corner}.lon").alias("lon"), F.col(f"{corner}.lat").alias("lat"))
        out = out.join(target, here == F.col("_from"), "left").withColumn(corner, F.coalesce("_to", corner)).drop("_from", "_to")
    return out.select(*grids.columns)


def seamless_grid_map(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Write the typed grid map with its seams closed, in the form it came in."""
    return write_table(seamless_grids(tables.grid_shapes(spark, base)), spark, "seamless_grid_map", output)
