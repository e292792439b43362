"""Finding benchmark text in documents by winnowed fingerprints.

Words are runs of letters, digits and non-ASCII characters, with A-Z
lower-cased.  A benchmark item counts as present where ten consecutive words of
it stand in a document; an item of fewer words, where all of it does.

A fingerprint of ten words is the smallest hash among their seven 4-grams.  Each
side keeps the fingerprints of all its ten-word windows, and equal windows have
equal fingerprints, so no shared window escapes the join.  Documents that share
a fingerprint are then read again, and the windows at the shared fingerprints
are compared in full.  Shorter items are proposed by their longest word instead.

Null and empty texts have no words.  Repeated rows get equal results, and so do
repeated items: one id counts once, a null id not at all.  Without benchmark
items every document is clean.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import stored, table, with_neutral_names

WINDOW = 10
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEPARATORS_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)  # lower() is faster, and changes A-Z alone there
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _with_next(values: Column, step: int, join: Callable[[Column, Column], Column]) -> Column:
    """Each element joined with the one ``step`` places on."""
    return _let(values, lambda v: F.zip_with(
        v, F.slice(v, step + 1, F.greatest(F.size(v) - step, F.lit(0))), join))


def fingerprints(tokens: Column) -> Column:
    """Per start position, the fingerprint of the ten words that follow (incomplete windows at the end included)."""
    grams = F.transform(tokens, lambda w: F.xxhash64(w))
    grams = _with_next(grams, 1, lambda a, b: F.shiftleft(a, 1).bitwiseXOR(b))
    grams = _with_next(grams, 2, lambda a, b: F.shiftleft(a, 2).bitwiseXOR(b))
    for step in (1, 2, 3):  # minima of 2, 4 and then 7 neighbours
        grams = _with_next(grams, step, lambda a, b: F.least(a, b))
    return grams


def _windows(tokens: Column, width: int, starts: Column | None = None) -> Column:
    """Position, width and 128-bit hash of the windows of ``width`` words at ``starts`` (default: all)."""
    every = F.when(F.size(tokens) >= width, F.sequence(F.lit(1), F.size(tokens) - width + 1))
    return F.transform(starts if starts is not None else F.coalesce(every, F.array().cast("array<int>")), lambda i: F.struct(
        i.alias("at"), F.lit(width).alias("width"), F.xxhash64(F.slice(tokens, i, width)).alias("h"),
        F.xxhash64(F.lit(1), F.slice(tokens, i, width)).alias("g")))


def _longest(tokens: Column) -> Column:
    return F.array_max(F.transform(tokens, lambda w: F.struct(F.length(w).alias("n"), w.alias("w"))))["w"]


def _benchmark_windows(items: DataFrame, short: list[int]) -> DataFrame:
    """Every window of every item, with the item's id; a short item is one window."""
    windows = F.when(F.size("words") >= WINDOW, _windows(F.col("words"), WINDOW))
    for width in short:
        windows = windows.when(F.size("words") == width, _windows(F.col("words"), width))
    return items.select("item", F.inline(windows)).select("item", "width", "h", "g").distinct()


def _proposed(documents: DataFrame, items: DataFrame, short: list[int]) -> DataFrame:
    """Keys of documents that may hold an item, with the fingerprints they share with long items."""
    long_items = items.where(f"size(words) >= {WINDOW}").select(F.explode(fingerprints(F.col("words"))).alias("mark"))
    keys = (documents.select("key", F.explode(F.array_distinct(fingerprints(words(F.col("text"))))).alias("mark"))
            .join(long_items.distinct(), "mark").groupBy("key").agg(F.collect_set("mark").alias("marks")))
    if short:
        rare = items.where(f"size(words) < {WINDOW}").select(_longest(F.col("words")).alias("word")).distinct()
        by_word = (documents.select("key", F.explode(F.array_distinct(words(F.col("text")))).alias("word"))
                   .join(rare, "word").select("key", F.lit(None).cast("array<long>").alias("marks")).distinct())
        keys = keys.union(by_word).groupBy("key").agg(F.max("marks").alias("marks"))
    return keys


def overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row key of a document with benchmark text: ``n_hit`` words and the sorted ``items``."""
    items = stored(benchmark.select(F.col("item_id").cast("string").alias("item"), "text",
                                    words(F.col("text")).alias("words")).where("size(words) > 0"), "benchmark_items")
    short = sorted(r[0] for r in items.where(f"size(words) < {WINDOW}").select(F.size("words")).distinct().collect())
    spans = stored(_benchmark_windows(items, short), "benchmark_windows")
    keyed = documents.select(row_key().alias("key"), "text")
    proposed = stored(_proposed(keyed, items, short), "proposed_documents")

    def candidates(tokens: Column) -> Column:
        marks = fingerprints(tokens)
        starts = F.filter(F.transform(marks, lambda m, i: F.when(F.array_contains("marks", m), i + 1)),
                          lambda i: i <= F.size(tokens) - WINDOW + 1)
        return F.concat(_windows(tokens, WINDOW, starts), *[_windows(tokens, width) for width in short])

    read = keyed.join(proposed, "key").dropDuplicates(["key"])
    hits = stored(read.select("key", F.inline(_let(words(F.col("text")), candidates)))
                  .join(spans.select("width", "h", "g").distinct(), ["width", "h", "g"]), "benchmark_hits")
    covered = F.aggregate(
        F.array_sort(F.collect_list(F.struct("at", (F.col("at") + F.col("width")).alias("end")))),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda seen, x: F.struct(
            F.greatest(seen["end"], x["end"]).alias("end"),
            (seen["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(seen["end"], x["at"]))).alias("n")),
        lambda seen: seen["n"])
    per_item = (hits.select("key", "width", "h", "g").distinct().join(spans, ["width", "h", "g"])
                .groupBy("key").agg(F.array_sort(F.collect_set("item")).alias("items")))
    return hits.groupBy("key").agg(covered.alias("n_hit")).join(per_item, "key")


def row_key() -> Column:
    """Names a row by its id and text; equal rows share it, and so share their result."""
    return F.xxhash64("doc_id", "text")


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its words, how many of them repeat benchmark text, and which items."""
    documents = table(spark, base, "documents")
    found = overlaps(documents, table(spark, base, "benchmark"))
    n_words = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), SEPARATORS_ANY_CASE), ""))
    rows = documents.select("doc_id", row_key().alias("key"), n_words.cast("long").alias("n_words"))
    return rows.join(found, "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"))


def clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark text.  Other columns are kept, whatever their names."""
    found = overlaps(documents, benchmark).select(F.col("key").alias("_found"))
    return with_neutral_names(documents, ("doc_id", "text"),
                              lambda rows: rows.join(found, row_key() == F.col("_found"), "left_anti"))
