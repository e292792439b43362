"""Removing long byte strings that repeat anywhere in a corpus, by run-compressed suffix indexes.

Every byte covered by a ``SPAN``-byte string that also starts elsewhere goes;
texts count as UTF-8 and matches never cross texts.

First the corpus is cut by content: the starts of equal strings have equal
smallest hashes of the ``GRAM``-byte strings inside them, so each string belongs
to one anchor, and equal strings to equal anchors.  Anchors that occur once have
nothing to repeat.  Where all surroundings of an anchor are equal, all of it
repeats.  The distinct surroundings of the other anchors go together into
suffix indexes: the Burrows-Wheeler transform of such repetitive text has few
runs, match lengths are measured at the run ends only, and all others follow from
them, one less at each step through the text.

An anchor with very many different surroundings would make an index too large
for a task; its strings are compared by 64-bit hashes with a distributed count.

Null and empty texts lose nothing.  Repeated rows repeat each other's text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.membership import among, folded_set
from tessera.llm.tables import stored, table
from tessera.llm.text import SpanHasher, mix, slices

SPAN, GRAM = 400, 200
INDEX_BYTES = 1 << 20
MOST_SURROUNDINGS = 1500  # with INDEX_BYTES, keeps an index under 2**21 bytes
LOW = np.uint64(0xFFFFFFFF)


def anchors(hasher: SpanHasher, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with a common anchor: text number, anchor position, first and last start."""
    length, width = int(offsets[-1]), SPAN - GRAM + 1
    n = length - SPAN + 1
    if n <= 0:
        return (np.zeros(0, dtype=np.int64),) * 4
    grams = hasher.windows(GRAM) & ~LOW | np.arange(length - GRAM + 1, dtype=np.uint64)  # of equal ones, the leftmost
    rows = np.concatenate([grams, np.full(-len(grams) % width, ~np.uint64(0))]).reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    at = (np.minimum(after[:n], before[width - 1: width - 1 + n]) & LOW).astype(np.int64)
    own = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at[own[:n] != own[SPAN - 1:]] = -1  # strings that would cross from one text into the next
    edge = np.flatnonzero(at[1:] != at[:-1]) + 1
    first, last = np.append(0, edge), np.append(edge, n) - 1
    whole = at[first] >= 0
    return own[first[whole]], at[first[whole]], first[whole], last[whole]


def _described(documents: DataFrame, columns: str, describe) -> DataFrame:
    """One row per anchor with the given columns of ``describe(data, hasher, keys, offsets, anchors)``."""
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            hasher = SpanHasher(data)
            own, at, first, last = anchors(hasher, offsets)
            keys = batch.column("key").to_numpy(zero_copy_only=False)[own]
            gram = hasher.spans(at, at + GRAM)
            around = mix(hasher.spans(first, last + SPAN) + (at - first).astype(np.uint64))
            start = first - offsets[own]
            arrays = describe(data, hasher, keys, gram, around, start, first, last)
            yield pa.RecordBatch.from_arrays(arrays, names)

    return documents.select("key", "text").mapInArrow(run, columns)


def _place(keys: np.ndarray, start: np.ndarray) -> np.ndarray:
    return mix(keys.view(np.uint64) + mix(start.astype(np.uint64)))


def repeated_starts(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which positions of ``text`` start a ``SPAN``-byte string that occurs again in it.

    ``text`` joins several pieces; ``ends`` has the end of each position's piece.
    """
    n = len(text)
    place, step = np.arange(n), 8
    padded = np.concatenate([text, np.zeros(step, dtype=np.uint8)]).astype(np.uint64)
    rank = np.zeros(n, dtype=np.uint64)
    for j in range(step):
        rank = rank << np.uint64(8) | np.where(place + j < ends, padded[j: j + n], np.uint64(0))
    longest = int((ends - place).max(initial=0))
    while True:
        order = np.argsort(rank)
        ordered = rank[order]
        names = np.zeros(n, dtype=np.int64)
        names[order] = np.cumsum(np.append(1, ordered[1:] != ordered[:-1]))
        if step >= longest:
            break
        rank = names.astype(np.uint64)
        for ahead in (step, 2 * step):
            to = np.minimum(place + ahead, n - 1)
            rank = rank << np.uint64(21) | np.where(place + ahead < ends, names[to], 0).astype(np.uint64)
        step *= 3
    order = np.argsort(names * n + place)  # suffixes that are equal up to their pieces' ends: by place

    # Run ends of the transform: neighbours in suffix order that different bytes (or piece starts) precede.
    starts = np.append(True, ends[1:] != ends[:-1])
    last = np.where(starts, 256 + place, np.append(0, text[:-1]))[order]
    cut = np.flatnonzero(last[1:] != last[:-1])
    a, b = order[cut], order[cut + 1]
    hasher = SpanHasher(text)
    low, high = np.zeros(len(a), dtype=np.int64), np.minimum(ends[a] - a, ends[b] - b)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = hasher.spans(a, a + middle) == hasher.spans(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)

    out = np.zeros(n, dtype=bool)
    for sampled in (b, a):  # matches with the neighbour above, then below
        reach = place.copy()
        reach[sampled] = sampled + low
        out |= np.maximum.accumulate(reach) - place >= SPAN
    return out & (ends - place >= SPAN)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated starts within surroundings that arrive ordered by anchor, a few whole anchors per index."""
    held: list[tuple[int, int, int, bytes]] = []

    def matches(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        sizes = np.array([len(r[3]) for r in rows])
        stops = np.cumsum(sizes)
        ends = np.repeat(stops, sizes)
        found = repeated_starts(np.frombuffer(b"".join(r[3] for r in rows), dtype=np.uint8), ends)
        edge = np.flatnonzero(np.diff(np.concatenate([[False], found, [False]]).astype(np.int8)))
        first, stop = edge[::2], edge[1::2]
        own = np.searchsorted(stops, first, side="right")
        base = np.array([r[2] for r in rows])[own] - (stops - sizes)[own]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array([r[1] for r in rows], dtype=np.int64)[own]), pa.array(first + base),
             pa.array(stop + base - 1 + SPAN)], ["key", "start", "end"])

    size = 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("gram", "key", "start", "around")), strict=True):
            if size >= INDEX_BYTES and row[0] != held[-1][0]:
                yield matches(held)
                held, size = [], 0
            held.append(row)
            size += len(row[3])
    if held:
        yield matches(held)


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``key``, ``start`` and ``end`` of byte ranges to remove (they may overlap); ``documents``: key, text."""
    def outline(data, hasher, keys, gram, around, start, first, last):
        return [pa.array(x) for x in (keys, gram.view(np.int64), around.view(np.int64), start,
                                      start + last - first + SPAN, _place(keys, start).view(np.int64))]

    found = stored(_described(documents, "key long, gram long, around long, start long, end long, place long", outline),
                   "anchors")
    of_gram = Window.partitionBy("gram")
    shared = stored(found.groupBy("gram", "around").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("place"))
                    .withColumn("kinds", F.count(F.lit(1)).over(of_gram)).where("n > 1 or kinds > 1"), "shared_anchors")
    whole = found.join(shared.where("n > 1").select("gram", "around"), ["gram", "around"]).select("key", "start", "end")

    chosen = shared.where(f"kinds between 2 and {MOST_SURROUNDINGS}").select("gram", "place")
    wanted = folded_set(chosen.select("place"))

    def surroundings(data, hasher, keys, gram, around, start, first, last):
        places = _place(keys, start)
        rows = np.flatnonzero(among(wanted, places))
        pieces = [data[a: b + SPAN].tobytes() for a, b in zip(first[rows].tolist(), last[rows].tolist(), strict=True)]
        return [pa.array(gram[rows].view(np.int64)), pa.array(places[rows].view(np.int64)), pa.array(keys[rows]),
                pa.array(start[rows]), pa.array(pieces, pa.binary())]

    # The folded set lets others pass too, more with every place in it; an index must hold the chosen ones only.
    partly = (_described(documents, "gram long, place long, key long, start long, around binary", surroundings)
              .join(chosen, ["gram", "place"], "left_semi").dropDuplicates(["gram", "place"]).drop("place")
              .repartition("gram").sortWithinPartitions("gram").mapInArrow(_index, "key long, start long, end long"))
    spans = whole.union(partly)
    crowded = shared.where(f"kinds > {MOST_SURROUNDINGS}").select("gram").distinct()
    if not crowded.isEmpty():
        spans = spans.union(_crowded_spans(documents, folded_set(crowded)))
    return spans


def _crowded_spans(documents: DataFrame, crowded: np.ndarray) -> DataFrame:
    """Repeated strings at the anchors in the folded set ``crowded``, by counting the hash of every string there."""
    def strings(data, hasher, keys, gram, around, start, first, last):
        rows = np.flatnonzero(among(crowded, gram))
        sizes = (last - first + 1)[rows]
        step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        at = np.repeat(first[rows], sizes) + step
        return [pa.array(np.repeat(keys[rows], sizes)), pa.array(np.repeat(start[rows], sizes) + step),
                pa.array(hasher.spans(at, at + SPAN).view(np.int64))]

    every = stored(_described(documents, "key long, start long, string long", strings), "crowded_anchors")
    again = every.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("string")
    return every.join(again, "string").select("key", "start", (F.col("start") + SPAN).alias("end"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    for batch, data, offsets in slices(batches):
        out = []
        for i, spans in enumerate(batch.column("spans").to_pylist()):
            text = data[offsets[i]: offsets[i + 1]]
            gone = np.zeros(len(text) + 2, dtype=np.int8)
            for span in spans or ():
                gone[span["start"] + 1: span["end"] + 1] = 1
            out.append((len(text), int(gone.sum()), int((np.diff(gone) == 1).sum()),
                        hashlib.sha256(text[gone[1:-1] == 0].tobytes()).hexdigest()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*out, strict=True))], names)


def repeated_text(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its bytes, how many of them repeat long strings of the corpus, and a digest of the rest."""
    documents = table(spark, base, "documents").select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    spans = (repeated_spans(documents).distinct().groupBy("key")
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    return documents.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
