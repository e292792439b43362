"""Keep one current grid assignment per store in a target table.

Each batch of raw store rows is merged by ``poi_id``: the batch's rows get
their grid codes, are unioned with the target's rows, and every store keeps
its version with the greatest ``update_time`` (ties broken by the row's other
values, so the pick never depends on arrival order).  Because the pick is a
deterministic maximum, merging is order-independent and idempotent: a late
older version never wins, and a batch merged twice changes nothing.  The table
is kept in ranges of ``poi_id``; a merge reads and writes only the ranges of its
stores and commits them together, so a stopped merge leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.operators import index as idx
from tessera.operators import ranged, versions
from tessera.plans.common import assign_raw_rows
from tessera.sources import tables

TARGET_SCHEMA = T.StructType(tables.POI_INFO.fields + [T.StructField("grid_code", T.StringType())])


# Store ids per range: a range holds one row for each store, so this bounds what a small batch rewrites.
RANGE_WIDTH = 100_000


def target_schema(with_grid: bool) -> T.StructType:
    return TARGET_SCHEMA if with_grid else tables.POI_INFO


def merge_batch(batch: DataFrame, target_root: str, index: idx.GridIndex | None = None,
                width: int = RANGE_WIDTH) -> int | None:
    """Merge a batch of raw store rows into the table at ``target_root``; returns the new version.

    With an ``index`` the rows carry their grid code; without, the table holds
    the raw columns only.  ``width`` is the number of ids per range, fixed with the first merge.
    """
    newest = versions.current_versions(batch.select(*tables.POI_COLUMNS))
    rows = assign_raw_rows(newest, index) if index is not None else newest
    return ranged.change(batch, target_root, "poi_id", width, target_schema(index is not None),
                         lambda present: versions.current_versions(
                             ranged.by_range(present.unionByName(rows), "poi_id", width), within="part"))


def read_target(spark: SparkSession, target_root: str, with_grid: bool = True) -> DataFrame:
    """The target table as of its latest committed merge (empty before the first)."""
    return ranged.read(spark, target_root, target_schema(with_grid))
