"""Structured Streaming jobs over raw store rows arriving as files.

Every job reads a folder of parquet files with the declared raw schema, keeps
its progress in a checkpoint folder and can be stopped and restarted at any
point without losing or repeating rows:

* ``assignment_stream`` appends each row with its grid code to a parquet file
  sink, whose commit log makes the output exactly-once;
* ``location_quarantine_stream`` sends valid rows and invalid rows (with a
  reason) to two file sinks;
* ``grid_counts_stream`` keeps running counts per grid in Spark's state store
  and writes the complete counts as a new snapshot after every micro-batch;
* ``current_version_stream`` merges every micro-batch into a versioned target
  table by ``poi_id``; the merge is idempotent, so a replayed batch is harmless
  and late, older versions never replace newer ones.

The grid index is built once from the static grid table and joined to the
stream (a stream-static join), broadcast when its measured size allows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import index as idx
from tessera.operators import prepare, snapshots
from tessera.plans import upsert
from tessera.plans.common import assign_raw_rows
from tessera.plans.conversion import location_rows
from tessera.sources import tables


def read_store_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw store rows as a stream of parquet files in ``source_dir``, with the declared schema."""
    reader = spark.readStream.schema(tables.POI_INFO)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    return query


def assignment_stream(spark: SparkSession, source_dir: str, index: idx.GridIndex, output_dir: str,
                      checkpoint_dir: str, files_per_batch: int | None = None, wait: bool = True) -> StreamingQuery:
    """Assign grids to streamed store rows and append them, with ``grid_code``, to ``output_dir``."""
    rows = read_store_stream(spark, source_dir, files_per_batch)
    assigned = assign_raw_rows(rows, index)
    query = (assigned.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start(output_dir))
    return _finish(query, wait)


def location_quarantine_stream(spark: SparkSession, source_dir: str, valid_dir: str, quarantine_dir: str,
                               checkpoint_dir: str, files_per_batch: int | None = None,
                               wait: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Validate streamed coordinate text: valid rows go on unchanged, invalid ones to quarantine with a reason."""
    rows = read_store_stream(spark, source_dir, files_per_batch)
    checked = prepare.points_from_text(rows)
    valid = checked.where(F.col("_reason").isNull()).select(*tables.POI_COLUMNS)
    bad = location_rows(rows).where(F.col("reason").isNotNull()).select("poi_id", "location", "reason")
    q1 = (valid.writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", os.path.join(checkpoint_dir, "valid"))
          .trigger(availableNow=True).start(valid_dir))
    q2 = (bad.writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", os.path.join(checkpoint_dir, "quarantine"))
          .trigger(availableNow=True).start(quarantine_dir))
    return _finish(q1, wait), _finish(q2, wait)


def grid_counts_stream(spark: SparkSession, source_dir: str, index: idx.GridIndex, counts_root: str,
                       checkpoint_dir: str, files_per_batch: int | None = None, wait: bool = True) -> StreamingQuery:
    """Running row counts per grid code ('' for rows inside no grid), snapshotted after every batch."""
    rows = read_store_stream(spark, source_dir, files_per_batch)
    assigned = assign_raw_rows(rows.select(*tables.POI_COLUMNS), index)
    counts = assigned.groupBy("grid_code").agg(F.count("*").alias("n_rows"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        snapshots.write(batch.select("grid_code", F.col("n_rows").cast("bigint")), counts_root)

    query = (counts.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    return _finish(query, wait)


def read_counts(spark: SparkSession, counts_root: str) -> DataFrame:
    """The latest committed running counts per grid code."""
    schema = T.StructType([T.StructField("grid_code", T.StringType()), T.StructField("n_rows", T.LongType())])
    df = snapshots.read(spark, counts_root, schema)
    return df if df is not None else spark.createDataFrame([], schema)


def current_version_stream(spark: SparkSession, source_dir: str, target_root: str, checkpoint_dir: str,
                           index: idx.GridIndex | None = None, files_per_batch: int | None = None,
                           wait: bool = True) -> StreamingQuery:
    """Merge every micro-batch of store rows into the versioned target table keyed by ``poi_id``.

    With an ``index`` the target also carries each store's grid code.
    """
    rows = read_store_stream(spark, source_dir, files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert.merge_batch(batch, target_root, index)

    query = (rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    return _finish(query, wait)
