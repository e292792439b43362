"""Mixing sources to target weights, by exact budgets of words.

Every document gets a hash-random key.  Documents are sorted by that key within
their source, in ranges of the key so that no task holds a whole source, and a
prefix sum of sizes over the ranges gives each document its place in the source.
A source whose budget exceeds its size is taken whole as often as it fits
(epochs); the cut of the last epoch falls at the exact word.

Null text has size 0 and is never taken.  A null source is a source of its own.
Repeated rows count each.  An empty table gives an empty mix.  Equal input gives
an equal mix, whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import stored, table, with_neutral_names

BLANKS = r"[\x20\x09-\x0D]+"
KEY_BITS = 12  # the leading bits of the key name its range


def word_count(text: Column) -> Column:
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")).cast("long")


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Weights that repeat over the sources in code-point order, null last; ``sources`` has a row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int"))
                          .alias("weight"))


def budgets(sizes: DataFrame, weights: DataFrame, share: float = 1.5, most_epochs: float = 2.0) -> DataFrame:
    """Word budget of each source: ``share`` of all words by weight, at most ``most_epochs`` times a source.

    What a full source can't take goes to the others by weight, until none is
    above its limit.  ``sizes`` (source, source_size) and ``weights`` (source,
    weight) have one row per source.  Sources fill in the order of limit per
    weight, so one ordered pass finds the level at which the rest stay.
    """
    rows = (sizes.join(weights, sizes.source.eqNullSafe(weights.source)).drop(weights.source)
            .withColumn("most", F.col("source_size") * F.lit(float(most_epochs))))
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    every = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", F.when(F.col("most") > level * F.col("weight"), level))
    rows = rows.withColumn("level", F.first("level", ignorenulls=True).over(every))
    return rows.select("source", "source_size", F.coalesce(F.least("most", F.col("level") * F.col("weight")), "most")
                       .alias("target"))


def take(rows: DataFrame, targets: DataFrame, parts: DataFrame) -> DataFrame:
    """Append ``taken``, the words the mix takes of each row, and the row's source size and target.

    ``rows`` has ``source``, ``size``, ``key`` and ``part`` (the key's range);
    ``parts`` has the total size of each range of each source.
    """
    starts = parts.withColumn("start", F.sum("part_size").over(
        Window.partitionBy("source").orderBy("part")) - F.col("part_size"))
    starts = (starts.join(targets, starts.source.eqNullSafe(targets.source)).drop(targets.source)
              .withColumnsRenamed({"source": "s", "part": "p"}))
    within = Window.partitionBy("source", "part").orderBy("key", "doc_id", "size")
    placed = rows.withColumn("within", F.sum("size").over(
        within.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size"))
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0))
    rest = budget - epochs * F.col("source_size") - F.col("start") - F.col("within")
    return (placed.join(starts.drop("part_size"), F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
            .withColumn("taken", epochs * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size"))))
            .drop("s", "p", "start", "within"))


def mix(documents: DataFrame, seed: int = 17, share: float = 1.5, most_epochs: float = 2.0,
        cycle: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Every document with ``size``, ``source_size``, ``target`` and ``taken`` (words, repeats counted)."""
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("key"))
                  .withColumn("part", F.shiftright("key", 64 - KEY_BITS).cast("int")), "mixing")
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    sizes = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    targets = budgets(sizes, cyclic_weights(sizes, cycle), share, most_epochs)
    return take(rows, targets, parts)


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes, by source weights."""
    return mix(table(spark, base, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(documents: DataFrame, copy: str | None = None, **options) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, with its own columns.

    Documents stay whole: the one in which a source's cut falls is taken once
    more if the mix takes at least half of it, so a source misses its budget by
    less than half a document.  ``copy`` names a column to add, which counts the
    times a document is taken from 1; no column of the documents may have that
    name.  Other columns are kept, whatever their names.
    """
    chosen = mix(documents, **options)
    times = chosen.where("size > 0").select(
        F.col("key").alias("_key"), F.round(F.col("taken") / F.col("size")).cast("int").alias("_times"))
    times = times.where("_times > 0").groupBy("_key").agg(F.max("_times").alias("_times"))

    def repeated(rows: DataFrame) -> DataFrame:
        keyed = rows.withColumn("_key", F.xxhash64(F.lit(options.get("seed", 17)), "doc_id", "text"))
        return (keyed.join(times, "_key").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
                .select(*rows.columns, *([F.col("_copy").alias(copy)] if copy else [])))

    return with_neutral_names(documents, ("doc_id", "text"), repeated)
