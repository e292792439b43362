"""Version handling for store rows: one row per version, ``poi_id`` repeats.

The current version of a store is its row with the greatest ``update_time``.
Rows that tie on it are ordered by the remaining columns so the pick is
deterministic; any tied row is returned whole.  The pick is a ``max`` over a
struct, which Spark aggregates partially on the map side, so a store with very
many versions or copies never gathers them in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _latest(df: DataFrame, key: str, order: str, within: str | None = None) -> DataFrame:
    keys = [within, key] if within else [key]
    rest = [c for c in df.columns if c not in (*keys, order)]
    packed = F.struct(F.col(order).alias("_o"), *[F.col(c) for c in rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_v"))
    fields = [F.col("_v").getField("_o").alias(order)] + [F.col("_v").getField(c).alias(c) for c in rest]
    return best.select(*keys, *fields).select(*df.columns)


def current_versions(poi_info: DataFrame, key: str = "poi_id", order: str = "update_time",
                     columns: list[str] | None = None, within: str | None = None) -> DataFrame:
    """One row per ``key``: the version with the greatest ``order`` value, columns unchanged.

    ``columns`` keeps only ``key``, ``order`` and those columns (in table
    order) before the pick.  Ties are then broken on the kept columns alone, so
    the result is still one whole tied row of the kept columns, and the scan
    reads only what the job needs.  ``within`` names a column that follows from
    ``key``: rows that already lie together by it are not shuffled again.
    """
    if columns is not None:
        poi_info = poi_info.select(*[c for c in poi_info.columns if c in (key, order, within) or c in columns])
    return _latest(poi_info, key, order, within)


def versions_as_of(poi_info: DataFrame, t: Column, key: str = "poi_id", order: str = "update_time",
                   columns: list[str] | None = None) -> DataFrame:
    """Current versions as recorded by time ``t``: only versions written at or before ``t`` count.

    ``columns`` limits the kept columns as in :func:`current_versions`.
    """
    return current_versions(poi_info.where(F.col(order) <= t), key, order, columns)


def is_open(status: str = "status", off_date: str = "off_date") -> Column:
    """Open now: status 1 and no closing date."""
    return (F.col(status) == 1) & F.col(off_date).isNull()
