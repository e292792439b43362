"""Uniform shuffle of documents into shards of exactly equal counts.

Documents lie in blocks.  How many documents each block sends to each shard is
drawn first, from the multivariate hypergeometric law that a uniform shuffle
follows, so that every shard ends up with its exact count.  Each block is then
permuted and cut by its row of that matrix, the pieces are exchanged, and each
shard is permuted again.  Every order comes from seeded hashes: reruns and
recomputed tasks agree.

Null ids and null texts are ordinary values.  Equal rows are numbered, so that each
has a place of its own.  With fewer documents than shards, some shards stay empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import table, unused_name, with_neutral_names

BLOCK_ROWS = 50_000


def communication_matrix(block_sizes: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Documents sent from each block (row) to each shard (column), for shard counts at most one apart.

    Every document first goes to any shard with equal chance, which takes one
    multinomial draw per block.  Then each overfull shard gives random documents
    of its own to free places elsewhere.  No step prefers a document, so with the
    exact counts reached, all ways to fill the shards are equally likely: the
    multivariate hypergeometric law.  The documents moved are about as many as
    the square root of all documents times the shards.
    """
    total = int(block_sizes.sum())
    room = np.full(shards, total // shards, dtype=np.int64)
    room[: total % shards] += 1
    draw = np.random.default_rng(seed)
    sent = draw.multinomial(block_sizes, np.full(shards, 1 / shards))
    surplus = sent.sum(axis=0) - room
    moved = [np.zeros(0, dtype=np.int64)]
    for shard in np.flatnonzero(surplus > 0):
        ends = sent[:, shard].cumsum()
        places = draw.choice(int(ends[-1]), int(surplus[shard]), replace=False, shuffle=False)
        moved.append(np.searchsorted(ends, places, side="right"))
        sent[:, shard] -= np.bincount(moved[-1], minlength=len(sent))
    free = np.repeat(np.arange(shards), np.maximum(-surplus, 0))
    np.add.at(sent, (draw.permutation(np.concatenate(moved)), free), 1)
    return sent


def _numbered(documents: DataFrame, copy: str) -> DataFrame:
    """The documents with the column ``copy``, which counts equal rows from 1."""
    counted = documents.groupBy(*documents.columns).agg(F.count(F.lit(1)).alias(copy))
    return counted.withColumn(copy, F.explode(F.sequence(F.lit(1).cast("long"), copy)))


def shuffle_into_shards(documents: DataFrame, shards: int, seed: int = 23, copy: str | None = None) -> DataFrame:
    """The documents with ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... within the shard).

    ``copy`` names a column that already tells equal rows apart; it is left out
    of the result.  Other columns are kept, whatever their names: if there is a
    ``shard`` or ``slot`` among them, the new one gets an underscore in front.
    """
    kept = [c for c in documents.columns if c != copy]
    added = [unused_name(name, kept) for name in ("shard", "slot")]
    placed = with_neutral_names(documents, (), lambda rows: _shuffled(
        rows, shards, seed, None if copy is None else rows.columns[documents.columns.index(copy)]))
    return placed.toDF(*kept, *added)


def _shuffled(documents: DataFrame, shards: int, seed: int, copy: str | None) -> DataFrame:
    spark = documents.sparkSession
    blocks = max(1, -(-documents.count() // BLOCK_ROWS))
    columns = [c for c in documents.columns if c != copy]
    if copy is None:
        documents = _numbered(documents, "_copy")
    rows = (documents.withColumn("_key", F.xxhash64(F.lit(seed), *documents.columns))
            .withColumn("_block", F.pmod(F.xxhash64(F.lit("block"), "_key"), F.lit(blocks))))
    sizes = rows.groupBy("_block").count().toPandas().sort_values("_block")
    sent = communication_matrix(sizes["count"].to_numpy(dtype=np.int64), shards, seed)
    ends = pa.ListArray.from_arrays(np.arange(len(sent) + 1, dtype=np.int32) * shards, sent.cumsum(axis=1).ravel())
    cuts = spark.createDataFrame(pa.table({"_block": sizes["_block"].to_numpy(dtype=np.int64), "_cuts": ends}))
    place = F.row_number().over(Window.partitionBy("_block").orderBy("_key")) - 1
    dealt = (rows.withColumn("_place", place).join(cuts, "_block")
             .withColumn("shard", F.size(F.filter("_cuts", lambda cut: cut <= F.col("_place"))))
             .withColumn("_again", F.xxhash64(F.lit("again"), "_key"))
             .withColumn("_part", F.pmod("_again", F.lit(blocks))))
    dealt = dealt.drop("_cuts", "_place", "_block")
    parts = dealt.groupBy("shard", "_part").count()
    starts = parts.select("shard", "_part", (F.sum("count").over(
        Window.partitionBy("shard").orderBy("_part")) - F.col("count")).alias("_start"))
    order = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_again"))
    return (dealt.withColumn("_order", order).join(starts, ["shard", "_part"])
            .withColumn("slot", F.col("_start") + F.col("_order") - 1)
            .select(*[dealt[c] for c in columns], "shard", "slot"))


def shard_plan(spark: SparkSession, base: str) -> DataFrame:
    """The shard and slot of every document, for 40 shards of equal counts."""
    documents = table(spark, base, "documents")
    slim = documents.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.xxhash64("text").alias("text"))
    return shuffle_into_shards(slim, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
