"""The stores' past: a stored table of versions with their grids, and the periods they make up.

Versions arrive in batches of any split and order.  Each batch is merged into a
table kept in ranges of ``poi_id``, which holds one row per store and
``update_time``; merging rewrites only the ranges the batch touches and commits
them together.  Periods follow from the table when it is read: a late version
then changes its neighbours' periods without any of them having to be mended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import index as idx
from tessera.operators import ranged, sequence
from tessera.plans.common import assign_raw_rows
from tessera.plans.upsert import RANGE_WIDTH

STATE = ["grid_code", "status", "brand_id"]
VERSIONS = T.StructType([T.StructField("poi_id", T.LongType()), T.StructField("update_time", T.TimestampType()),
                         T.StructField("grid_code", T.StringType()), T.StructField("status", T.IntegerType()),
                         T.StructField("brand_id", T.IntegerType())])


def _one_per_time(rows: DataFrame, *within: str) -> DataFrame:
    """One whole row per store and time: the greatest, so that neither order nor repeats matter."""
    kept = rows.groupBy(*within, "poi_id", "update_time").agg(F.max(F.struct(*STATE)).alias("kept"))
    return kept.select(*within, "poi_id", "update_time", "kept.*")


def merge_versions(batch: DataFrame, root: str, index: idx.GridIndex, width: int = RANGE_WIDTH) -> int | None:
    """Merge raw store rows into the version table at ``root``; returns the version committed."""
    rows = assign_raw_rows(batch.select("poi_id", "update_time", "location", "status", "brand_id"), index).select(*VERSIONS.names)
    rows = _one_per_time(rows)  # copies must not gather in the task of their range
    return ranged.change(batch, root, "poi_id", width, VERSIONS, lambda present: _one_per_time(
        ranged.by_range(present.unionByName(rows), "poi_id", width), "part"))


def _differs(prefix: str) -> Column:
    same = [F.col(c).eqNullSafe(F.col(prefix + c)) for c in STATE]
    return F.col(f"{prefix}update_time").isNull() | ~(same[0] & same[1] & same[2])


def periods(versions: DataFrame) -> DataFrame:
    """Runs of versions alike in grid, status and brand: from the first one's time to the next run's, null for the last.

    A store with a very long history is split over several tasks.
    """
    seen = sequence.with_previous(versions, "poi_id", ["update_time"], ["update_time", *STATE])
    starts = seen.where(_differs("prev_")).select(*VERSIONS.names)
    # Backwards in time, the previous run is the one that follows.
    back = starts.withColumn("back", -F.unix_micros("update_time"))
    ended = sequence.with_previous(back, "poi_id", ["back"], ["update_time"], prefix="next_")
    return ended.select("poi_id", F.col("update_time").alias("valid_from"), F.col("next_update_time").alias("valid_to"), *STATE)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The periods of all stores as of the latest merge."""
    return periods(ranged.read(spark, root, VERSIONS))
