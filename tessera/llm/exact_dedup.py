"""Exact deduplication of documents by a stream with keyed state that never expires.

Documents arrive as files.  A streaming aggregation keeps one state row per text
digest, on the executors' disks: the largest document id, where that document
lies (file and row), and the number of copies.  The digest only proposes equal
texts; every proposed copy is compared byte by byte with the kept document.

Null text counts as empty text.  Rows with a null id count as copies, but stay
only if no copy has an id.  Repeated rows are copies of each other, and all of
those that carry the kept id are marked as kept.  An empty folder gives an empty
result.  Columns other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import stored, table
from tessera.storage import fresh_path

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Every state partition would otherwise reserve megabytes of disk ahead of its writes.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _rows(documents: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select("doc_id", text.alias("text"), digest(text).alias("digest"),
                            F.struct("_metadata.file_path", "_metadata.row_index").alias("place"))


def update_state(arriving: DataFrame, checkpoint: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Feed the files that arrived since the last call into the state under ``checkpoint``; return the whole state.

    ``arriving`` is a streaming read of the document files.  The result has one
    row per digest: ``digest``, ``kept`` (doc_id, place) and ``copies``.
    """
    spark = arriving.sparkSession
    before = {k: spark.conf.get(k, None) for k in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        counted = (_rows(arriving, digest).groupBy("digest")
                   .agg(F.max(F.struct("doc_id", "place")).alias("kept"), F.count(F.lit(1)).alias("copies")))
        (counted.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.digest", F.col("value.max").alias("kept"), F.col("value.count").alias("copies"))


def _only(rows: DataFrame, digests: DataFrame) -> DataFrame:
    """Drop most ``rows`` whose digest is not among ``digests``, before any shuffle.

    The digests are folded into a table of at most 2**20 rows, whatever their
    number, so it can go to every task.
    """
    fold = F.shiftrightunsigned(F.xxhash64("digest"), 64 - 20).alias("fold")
    return rows.withColumn("fold", fold).join(F.broadcast(digests.select(fold).distinct()), "fold", "left_semi").drop("fold")


def resolve(documents: DataFrame, state: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Per document: ``doc_id``, ``digest``, ``keep_id`` (the copy that stays) and ``group_size``.

    Texts that share a digest but differ in any byte form groups of their own.
    """
    rows = _rows(documents, digest)
    single = (rows.select("doc_id", "digest").join(state.where("copies = 1").select("digest"), "digest")
              .select("doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")))
    repeated = stored(state.where("copies > 1"), "repeated_digests")
    kept = (_only(rows, repeated).join(repeated, "digest").where("place = kept.place")
            .select("digest", F.col("text").alias("kept_text"), F.col("kept.doc_id").alias("keep_id"), "copies"))
    checked = stored(_only(rows, repeated).select("doc_id", "digest", "text").join(kept, "digest").select(
        "doc_id", "digest", "keep_id", "copies",
        F.when(F.col("text") != F.col("kept_text"), F.col("text")).alias("other")), "checked_copies")
    others = (checked.where("other is not null").groupBy("digest", "other")
              .agg(F.max("doc_id").alias("other_id"), F.count(F.lit(1)).alias("other_copies")))
    foreign = others.groupBy("digest").agg(F.sum("other_copies").alias("foreign"))
    copies = (checked.join(others, ["digest", "other"], "left").join(foreign, "digest", "left")
              .select("doc_id", "digest",
                      F.when(F.col("other").isNull(), F.col("keep_id")).otherwise(F.col("other_id")).alias("keep_id"),
                      F.coalesce("other_copies", F.col("copies") - F.coalesce("foreign", F.lit(0)))
                      .alias("group_size")))
    return single.unionByName(copies)


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the copy of its text that stays (the largest id), and the number of copies."""
    documents = table(spark, base, "documents")
    arriving = spark.readStream.schema(documents.schema).parquet(f"{base}/documents.parque[t]")
    state = update_state(arriving, fresh_path(spark, "exact_copies"))
    return resolve(documents, state).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))
