"""Grid assignments that follow the map while a new release of it arrives in batches.

The stored table has a row for every grid and place of a store inside it, and one
row without a place for every grid, so that grids without stores are known too.
It is kept in parts by grid: a batch of changed grids replaces their rows, by
matching all places to the changed grids alone, and commits the parts it touched
together.  As a grid's rows depend on its latest shape only, a repeated batch
changes nothing, and batches about different grids may come in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import index as idx
from tessera.operators import match, prepare, ranged
from tessera.storage import ensure_checkpoint_dir

PARTS = 64
MATCHES = T.StructType([T.StructField("grid_part", T.LongType()), T.StructField("grid_code", T.StringType()),
                        T.StructField("_lon", T.DoubleType()), T.StructField("_lat", T.DoubleType())])


def apply_grids(stores: DataFrame, polys: DataFrame, root: str, parts: int = PARTS) -> int | None:
    """Bring the table at ``root`` up to date with the grids ``polys``, new or changed; returns the version committed.

    Grids without valid corners are withdrawn.  ``parts`` is fixed with the first call.
    """
    ensure_checkpoint_dir(polys.sparkSession)
    polys = polys.checkpoint()  # read several times below
    part = F.pmod(F.xxhash64("grid_code"), F.lit(parts)).alias("grid_part")
    places = prepare.points_from_struct(stores).select("_lon", "_lat").where("_lon is not null and _lat is not null").distinct()
    inside = match.pairs(places, idx.build_index(polys)).select(F.col("_g.grid_code").alias("grid_code"), "_lon", "_lat")
    known = polys.select("grid_code", F.lit(None).cast("double").alias("_lon"), F.lit(None).cast("double").alias("_lat"))
    rows = inside.union(known).select(part, "grid_code", "_lon", "_lat")
    changed = polys.select("grid_code")
    return ranged.change(changed.select(part), root, "grid_part", 1, MATCHES,
                         lambda present: present.join(changed, "grid_code", "left_anti").select(*MATCHES.names).union(rows))


def assignments(spark: SparkSession, stores: DataFrame, root: str, out: str = "grid_code") -> DataFrame:
    """The stores with the smallest code of the grids that contain them now; the empty string when none does."""
    best = ranged.read(spark, root, MATCHES).where("_lon is not null").groupBy("_lon", "_lat").agg(F.min("grid_code").alias(out))
    return (prepare.points_from_struct(stores).join(best, ["_lon", "_lat"], "left")
            .withColumn(out, F.coalesce(out, F.lit(""))).select(*[c for c in stores.columns if c != out], out))
