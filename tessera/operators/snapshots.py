"""Versioned parquet tables: each change writes a whole new snapshot folder.

A table is a root folder holding ``v=<n>`` snapshot folders.  A snapshot
counts once Spark's commit protocol has written its ``_SUCCESS`` marker, so a
job that stops half way leaves the table as it was; readers always take the
highest committed version.  Nothing is rewritten or deleted: every write
takes a version number above all folders present, committed or not, so a
replayed write simply adds an equal snapshot.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VERSION = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def versions(spark: SparkSession, root: str) -> tuple[list[int], list[int]]:
    """(all snapshot versions found, committed versions), both ascending."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return [], []
    found, committed = [], []
    for status in fs.listStatus(hroot):
        m = _VERSION.match(status.getPath().getName())
        if not (m and status.isDirectory()):
            continue
        v = int(m.group(1))
        found.append(v)
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if fs.exists(marker):
            committed.append(v)
    return sorted(found), sorted(committed)


def snapshot_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version}"


def latest(spark: SparkSession, root: str, at_most: int | None = None) -> int | None:
    """The highest committed version (not above ``at_most`` when given), or None."""
    _, committed = versions(spark, root)
    if at_most is not None:
        committed = [v for v in committed if v <= at_most]
    return committed[-1] if committed else None


def read(spark: SparkSession, root: str, schema: T.StructType, version: int | None = None) -> DataFrame | None:
    """The rows of a committed snapshot (the latest by default), or None when there is none."""
    v = latest(spark, root) if version is None else version
    if v is None:
        return None
    return spark.read.schema(schema).parquet(snapshot_path(root, v))


def next_version(spark: SparkSession, root: str) -> int:
    found, _ = versions(spark, root)
    return (found[-1] + 1) if found else 0


def write(df: DataFrame, root: str) -> int:
    """Write ``df`` as a new snapshot above every existing folder; returns its version."""
    version = next_version(df.sparkSession, root)
    df.write.mode("errorifexists").parquet(snapshot_path(root, version))
    return version
