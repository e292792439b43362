"""Ranked lexical search: the best documents for every item of a query table.

Only words of the items can score, so each document shrinks to how often it holds
them, and to a length norm m.  Documents alike in both, copies among them, form a
class: they are brought together by a hash and compared in full.  A class is
scored once and then stands for its members in ascending order of doc_id.  No more
than the ``top`` first members can be needed, so no class grows beyond them.

A word's weight is w = floor(1000 ln((2 N + 2) / (2 df + 1))) for N documents with
words, df of them with this one.  A document of n words, all documents having L,
has m = 75 + 25 n N div L, and an item scores the sum of
w (10**9 tf div (1000 tf + 12 m)) over its words, repeats included.

Items are taken in blocks of bounded size, as their words and weights are sent to
every task; each block reads all documents.  Tasks keep the best classes of every
item only.

Items or documents without words give no rows.  Repeated items count once, and
items that share an id are ranked each on their own.  Repeated documents are ranked
as often as they occur, those without an id after the others of equal score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.lexicon import hashed_words, places_in, text_of_word, words_of
from tessera.llm.scoring import append
from tessera.llm.tables import stored, table

TOP = 20
BLOCK_BYTES = 4 << 20
NO_ID = (1 << 63) - 1
CELLS = 1 << 21


def _vectors(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document its number of words ``n``, and which words of ``vocabulary`` it holds how often."""
    def count(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        hashes, words = hashed_words(data, offsets)
        places = places_in(vocabulary, hashes)
        at = np.flatnonzero(places >= 0)
        held, times = np.unique(text_of_word(words, at) * len(vocabulary) + places[at], return_counts=True)
        ends = pa.array(np.searchsorted(held, np.arange(len(offsets)) * len(vocabulary)), pa.int32())
        return [pa.array(np.diff(words)), pa.ListArray.from_arrays(ends, pa.array(held % len(vocabulary), pa.int32())),
                pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))]

    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    return append(rows, ["doc_id"], F.col("text"), "n long, words array<int>, times array<int>", count)


def _classes(vectors: DataFrame, n_documents: int, n_words: int, top: int) -> DataFrame:
    """One row for all documents with equal words, times and norm, with its first ``top`` members."""
    norm = F.expr(f"75 + (25 * n * {n_documents}L) div {n_words}L")
    rows = vectors.where("size(words) > 0").select("doc_id", norm.alias("m"), "words", "times")
    alike = ["mark", "m", "words", "times"]
    order = Window.partitionBy(*alike).orderBy("doc_id")
    return (rows.withColumn("mark", F.xxhash64("m", "words", "times"))
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= top)
            .groupBy(*alike).agg(F.array_sort(F.collect_list("doc_id")).alias("members")))


def _best(classes: DataFrame, weights: np.ndarray, items: list[np.ndarray], top: int) -> DataFrame:
    """Per task and item (by its place in ``items``), the ``top`` classes of highest score and smallest first member."""
    parts = [np.unique(x, return_counts=True) for x in items]
    word = np.concatenate([np.zeros(0, dtype=np.int64), *[w for w, _ in parts]])
    by_word = np.argsort(word, kind="stable")
    item = np.repeat(np.arange(len(items)), np.array([len(w) for w, _ in parts], dtype=np.int64))[by_word]
    value = (np.concatenate([np.zeros(0, dtype=np.int64), *[n for _, n in parts]]) * weights[word])[by_word]
    first = np.searchsorted(word[by_word], np.arange(len(weights) + 1))

    def scores(m: np.ndarray, words: pa.ListArray, times: pa.ListArray) -> np.ndarray:
        ends = words.offsets.to_numpy().astype(np.int64)
        held = words.values.to_numpy()[ends[0]: ends[-1]]
        tf = times.values.to_numpy()[times.offsets[0].as_py(): times.offsets[-1].as_py()].astype(np.int64)
        row = np.repeat(np.arange(len(m)), np.diff(ends))
        gain = 1_000_000_000 * tf // (1000 * tf + 12 * m[row])
        n = first[held + 1] - first[held]
        entry = np.arange(n.sum()) + np.repeat(first[held] - np.cumsum(n) + n, n)
        out = np.zeros(len(m) * len(items), dtype=np.int64)
        np.add.at(out, np.repeat(row, n) * len(items) + item[entry], np.repeat(gain, n) * value[entry])
        return out.reshape(len(m), len(items))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[] for _ in items]  # (-score, first member, members), in order
        for whole in batches:
            size = max(1, CELLS // max(1, len(items)))
            for batch in (whole.slice(i, size) for i in range(0, whole.num_rows, size)):
                m, words, times, members = batch.columns
                found = scores(m.to_numpy(), words, times)
                leader = members.values.to_numpy()[members.offsets.to_numpy()[:-1]]
                for k, held in enumerate(best):
                    column = found[:, k]
                    rows = np.flatnonzero(column >= (-held[-1][0] if len(held) == top else 1))
                    if len(rows):
                        rows = rows[np.lexsort((leader[rows], -column[rows]))[:top]]
                        held += [(-int(column[i]), int(leader[i]), members[i].as_py()) for i in rows.tolist()]
                        held.sort()
                        del held[top:]
        rows = [(k, -score, members) for k, held in enumerate(best) for score, _, members in held]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)],
                                             ["item", "score", "members"])

    return classes.select("m", "words", "times", "members").mapInArrow(rank, "item long, score long, members array<long>")


def _ranked_block(documents: DataFrame, items: DataFrame, top: int) -> DataFrame:
    """The ``top`` documents for each of a few ``items`` (item_id, text)."""
    rows = items.toArrow()
    texts = words_of(rows["text"].to_pylist())
    vocabulary = np.unique(np.concatenate([*texts, np.zeros(0, dtype=np.uint64)]))
    vectors = stored(_vectors(documents, vocabulary), "word_vectors")
    n_documents, n_words = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), dtype=np.int64)
    for word, n in vectors.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        holding[word] = n  # one row for each word of the items
    weights = np.floor(1000 * np.log((2 * n_documents + 2) / (2 * holding + 1))).astype(np.int64)
    classes = _classes(vectors, n_documents, max(n_words, 1), top)
    first = Window.partitionBy("item").orderBy(F.desc("score"), F.col("members")[0])
    each = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    found = (_best(classes, weights, [places_in(vocabulary, x) for x in texts], top)
             .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= top)
             .select("item", "score", F.explode("members").alias("doc_id"))
             .withColumn("rank", F.row_number().over(each)).where(F.col("rank") <= top))
    names = documents.sparkSession.createDataFrame(
        pa.table({"item": pa.array(range(len(texts)), pa.int64()), "item_id": rows["item_id"]}))
    return found.join(F.broadcast(names), "item").select(
        "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def ranked(documents: DataFrame, items: DataFrame, top: int = TOP, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``top`` highest-scoring documents (doc_id, text) for each of ``items`` (item_id, text)."""
    items = items.select("item_id", "text").where("text is not null").distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return reduce(DataFrame.union, [_ranked_block(documents, items.where(block == i), top) for i in range(blocks)])


def benchmark_sources(spark: SparkSession, base: str) -> DataFrame:
    """For each benchmark item, the documents whose words are most like it."""
    return ranked(table(spark, base, "documents"), table(spark, base, "benchmark"))
