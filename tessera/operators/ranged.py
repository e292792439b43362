"""Tables kept in ranges of an integer key, where a change rewrites only the ranges it touches.

Range k holds the keys from k times ``width`` on.  A change writes new files for
its ranges, then commits a small snapshot that names the current files of every
range.  Readers follow the latest snapshot, so they see all ranges of a change or
none, and a job that stops half way leaves the table as it was.  Rows without a
key lie in range 0.  One writer at a time; nothing is rewritten in place or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import snapshots

LAYOUT = T.StructType([T.StructField("part", T.LongType()), T.StructField("files", T.StringType()),
                       T.StructField("width", T.LongType())])


def commits(root: str) -> str:
    """The folder of snapshots that name the current files."""
    return f"{root.rstrip('/')}/commits"


def part_of(key: str, width: int) -> Column:
    value = F.coalesce(F.col(key), F.lit(0)).cast("long")
    return F.call_function("div", value - F.pmod(value, F.lit(width)), F.lit(width)).cast("long")


def by_range(rows: DataFrame, key: str, width: int) -> DataFrame:
    """``rows`` with the range of each as ``part``, all rows of a range together."""
    return rows.withColumn("part", part_of(key, width)).repartition("part")


def layout(spark: SparkSession, root: str) -> dict[int, tuple[str, int]]:
    """Per range its current files and its width; one entry for each range in use."""
    rows = snapshots.read(spark, commits(root), LAYOUT)
    return {} if rows is None else {r.part: (r.files, r.width) for r in rows.collect()}


def _read(spark: SparkSession, root: str, schema: T.StructType, parts: dict[int, tuple[str, int]]) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    paths = [f"{root.rstrip('/')}/rows/{files}/part={part}" for part, (files, _) in parts.items()]
    return spark.read.schema(schema).parquet(*paths)


def read(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All rows as of the latest commit; none before the first."""
    return _read(spark, root, schema, layout(spark, root))


def change(source: DataFrame, root: str, key: str, width: int, schema: T.StructType,
           update: Callable[[DataFrame], DataFrame]) -> int | None:
    """Replace the ranges that hold keys of ``source`` by what ``update`` makes of their present rows.

    When that comes from :func:`by_range` and still has ``part``, it is written as it lies, without another shuffle.
    Returns the version committed, or the present one when ``source`` is empty.
    """
    spark = source.sparkSession
    before = layout(spark, root)
    if any(known != width for _, known in before.values()):
        raise ValueError(f"the table at {root} has ranges of another width than {width}")
    touched = {r[0] for r in source.select(part_of(key, width)).distinct().collect()}
    if not touched:
        return snapshots.latest(spark, commits(root))
    present = _read(spark, root, schema, {part: files for part, files in before.items() if part in touched})
    files = uuid.uuid4().hex
    changed = update(present)
    if "part" not in changed.columns:
        changed = by_range(changed, key, width)
    (changed.select(*schema.names, "part")
     .write.partitionBy("part").parquet(f"{root.rstrip('/')}/rows/{files}"))
    after = before | {part: (files, width) for part in touched}
    return snapshots.write(spark.createDataFrame([(part, *entry) for part, entry in after.items()], LAYOUT), commits(root))
