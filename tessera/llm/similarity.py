"""Similarity join of documents by the Jaccard measure of their word shingles.

Documents and shingles form a sparse incidence matrix; two documents link when
the overlap count in their cell of the product of that matrix with its transpose
is large enough for their sizes.  Only columns that can decide a link are
multiplied first: for sets of n shingles and a least share t, two linked sets
always meet among the n - ceil(t n) + 1 rarest shingles of each.  The cells that
survive this bound, the bound on the two sizes, and a bound on the difference of
the sets are then counted in full, block by block.  The difference is bounded by
parity bits: where two sets' bits differ, some shingle is in only one of them.
A few such bits travel with every column; the pairs left by them are compared on
more bits, in proportion to the size of the sets, before whole sets are fetched.

Equal sets are one node throughout.  In a column with many nodes, all are first
compared with one of them; later only nodes of different components are paired,
so a crowd of near copies costs about one comparison each, and no link between
components is lost.

Null texts and texts without words have an empty set and no links.  A text of
fewer words than a shingle is one shingle.  Rows with equal ids keep their own
sets; a null id never names a component unless all of its ids are null.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.membership import among, folded_set
from tessera.llm.scoring import append
from tessera.llm.tables import stored, table, with_neutral_names
from tessera.llm.text import mix, shingle_sets, slices

COLUMN_BITS, PART_BITS = 22, 16
HUBS = 2
PARITY_WORDS = 16
PARITY = [f"p{i}" for i in range(PARITY_WORDS)]
CARRIED = 16  # a pair that meets among so many first columns of both sets is proposed in the first of them only


def _node(shingles: np.ndarray) -> int:
    """A 64-bit name of a set: equal sets share it."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles)))[0].astype(np.int64))


def _parity(shingles: np.ndarray, size: int = 64 * PARITY_WORDS) -> np.ndarray:
    """``size`` bits (a power of two), as bytes: whether an odd number of the set's shingles falls on each of them."""
    bits = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % size, minlength=size)
    return np.packbits((bits & 1).astype(np.uint8))


def _long_parity(shingles: np.ndarray) -> bytes:
    """At least two parity bits per shingle."""
    return _parity(shingles, max(64, 1 << (2 * len(shingles)).bit_length())).tobytes()


def _apart(x: np.ndarray, y: np.ndarray) -> int:
    """In how many parity bits two sets differ; the longer row of bits is folded to the length of the shorter."""
    while len(x) != len(y):
        x, y = sorted((x, y), key=len)
        y = y[: len(y) // 2] ^ y[len(y) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def sets(documents: DataFrame, keep: list[str], width: int) -> DataFrame:
    """The columns ``keep`` with ``n_shingles``, ``node`` (the name of the row's set; null: empty) and parity bits, few and many."""
    def describe(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        found = shingle_sets(data, offsets, width)
        return [pa.array([len(s) for s in found], pa.int64()),
                pa.array([_node(s) if len(s) else None for s in found], pa.int64()),
                *map(pa.array, np.stack([_parity(s).view(np.int64) for s in found], axis=1)),
                pa.array([_long_parity(s) for s in found], pa.binary())]

    added = ", ".join(["n_shingles long", "node long", *(f"{p} long" for p in PARITY), "bits binary"])
    return append(documents, keep, F.col("text"), added, describe)


def column_levels(documents: DataFrame, width: int) -> np.ndarray:
    """How common shingles are, on a coarse scale, with columns folded into a fixed number of counters."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COLUMN_BITS, dtype=np.uint32)
        for _, data, offsets in slices(batches):
            found = shingle_sets(data, offsets, width)
            np.add.at(total, np.concatenate(found) >> np.uint64(64 - COLUMN_BITS), 1)
        parts = np.minimum(total, 255).astype(np.uint8).reshape(-1, 1 << PART_BITS)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()),
                                          pa.array([p.tobytes() for p in parts], pa.binary())], ["part", "counts"])

    def total_levels(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << PART_BITS, dtype=np.int64)
        for batch in batches:
            for counts in batch.column("counts"):
                total += np.frombuffer(counts.as_buffer(), dtype=np.uint8)
        level = (8 * np.log2(1 + total)).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([level.tobytes()])],
                                         ["part", "counts"])

    schema = "part int, counts binary"
    parts = documents.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(total_levels, schema).toPandas()
    if parts.empty:
        return np.zeros(1 << COLUMN_BITS, dtype=np.uint8)
    return np.frombuffer(b"".join(map(bytes, parts.sort_values("part")["counts"])), dtype=np.uint8)


def deciding_columns(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """``shingle`` and ``node`` for the rarest shingles of each set, as many as the least overlap leaves open."""
    levels = column_levels(documents, width)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in slices(batches):
            found = [s for s in shingle_sets(data, offsets, width) if len(s)]
            rarest = [s[np.lexsort((s, levels[s >> np.uint64(64 - COLUMN_BITS)]))[: len(s) + 1 + -percent * len(s) // 100]]
                      for s in found]
            sizes = [len(r) for r in rarest]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([*rarest, np.zeros(0, np.uint64)]).view(np.int64)),
                 pa.array(np.repeat(np.array([_node(s) for s in found], dtype=np.int64), sizes))], ["shingle", "node"])

    return documents.select("text").mapInArrow(choose, "shingle long, node long")


def _vectors(documents: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """``node`` and its ``shingles`` (sorted, as bytes) for the given nodes."""
    wanted = folded_set(nodes)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, data, offsets in slices(batches):
            rows = {_node(s): s.tobytes() for s in shingle_sets(data, offsets, width) if len(s)}
            names = np.array([n for n in rows if n not in seen], dtype=np.int64)
            names = names[among(wanted, names.view(np.uint64))] if len(names) else names
            if len(seen) < 1_000_000:  # only spares repeats; what passes twice is dropped below
                seen.update(names.tolist())
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array([rows[n] for n in names.tolist()], pa.binary())],
                                             ["node", "shingles"])

    return documents.select("text").mapInArrow(pack, "node long, shingles binary").dropDuplicates(["node"])


def _may_link(x: str, y: str, percent: int) -> Column:
    """Bounds that every linked pair keeps: on the two sizes, and on the parity bits in which the sets differ."""
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    apart = reduce(add, (F.bit_count(F.col(f"{x}.{p}").bitwiseXOR(F.col(f"{y}.{p}"))) for p in PARITY))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * apart <= (100 - percent) * (n + m))


def _close(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs (a, b) of sets whose long rows of parity bits leave a link possible."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = [_apart(*(np.frombuffer(v.as_buffer(), dtype=np.uint8) for v in both))
                     for both in zip(batch.column("x"), batch.column("y"), strict=True)]
            total = batch.column("n").to_numpy() + batch.column("m").to_numpy()
            keep = (100 + percent) * np.array(apart, dtype=np.int64) <= (100 - percent) * total
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left, right = (nodes.select("node", "n", "bits").toDF(*names) for names in (("a", "n", "x"), ("b", "m", "y")))
    return pairs.distinct().join(left, "a").join(right, "b").select("a", "b", "n", "m", "x", "y").mapInArrow(
        compare, "a long, b long")


def _linked(pairs: DataFrame, nodes: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of sets whose overlap reaches ``percent`` of their union."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                overlap = int((y[at] == x).sum())
                keep.append(100 * overlap >= percent * (len(x) + len(y) - overlap))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = stored(_close(pairs, nodes, percent), "candidate_pairs")
    vectors = stored(_vectors(documents, pairs.select("a").union(pairs.select("b")), width), "shingle_vectors")
    left, right = (vectors.toDF(*names) for names in (("a", "x"), ("b", "y")))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(multiply, "a long, b long")


def links(documents: DataFrame, described: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between sets that connect all that belong together (not every pair of a crowd).

    ``described`` is what ``sets`` says of the documents.
    """
    nodes = described.where("node is not null").select("node", F.col("n_shingles").alias("n"), *PARITY, "bits")
    spread = Window.partitionBy("shingle").orderBy(
        F.xxhash64("node", F.pmod("shingle", F.lit(HUBS))), "node").rowsBetween(Window.unboundedPreceding, 0)
    columns = stored(deciding_columns(documents, width, percent).withColumn("hub", F.first("node").over(spread))
                     .where("node <> hub").distinct(), "deciding_columns")
    members = columns.select("shingle", "node").union(columns.select("shingle", "hub")).distinct()
    nodes = stored(nodes.join(members.select("node").distinct(), "node").dropDuplicates(["node"]), "nodes")

    to_hub = columns.select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    x, y = nodes.alias("x"), nodes.alias("y")
    near = (to_hub.join(x, F.col("a") == F.col("x.node")).join(y, F.col("b") == F.col("y.node"))
            .where(_may_link("x", "y", percent)).select("a", "b"))
    first = stored(_linked(near, nodes, documents, width, percent), "links_to_hubs")

    members = members.join(components(first), "node", "left").withColumn("component", F.coalesce("component", "node"))
    still_open = (members.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                  .where("low <> high").select("shingle"))
    members = members.join(still_open, "shingle")
    carried = members.groupBy("node").agg(F.slice(F.sort_array(F.collect_set("shingle")), 1, CARRIED).alias("carried"))
    members = stored(members.join(nodes.drop("bits").join(carried, "node"), "node"), "open_columns")
    x, y = members.alias("x"), members.alias("y")  # alike, so that one shuffle serves both
    met_before = F.exists("x.carried", lambda c: (c < F.col("x.shingle")) & F.array_contains("y.carried", c))
    rest = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") < F.col("y.component"))
                  & _may_link("x", "y", percent) & ~met_before)
    rest = rest.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    return first.union(_linked(rest, nodes, documents, width, percent))


def _grouped(documents: DataFrame, keep: list[str], width: int, percent: int) -> DataFrame:
    """The columns ``keep`` of every document with ``n_shingles`` and ``group``.

    Exactly the documents that links connect share a group, whatever their ids;
    an empty set has none.
    """
    described = stored(sets(documents, keep, width), "shingle_sets")
    groups = components(links(documents, described, width, percent))
    return described.join(groups, "node", "left").select(
        *keep, "n_shingles", F.coalesce("component", "node").alias("group"))


def similar_groups(documents: DataFrame, keep: list[str], width: int = 5, percent: int = 80) -> DataFrame:
    """The columns ``keep`` of every document with ``n_shingles`` and ``component_id``.

    That is the smallest ``doc_id`` that links lead to, the document's own
    included; ``keep`` must hold ``doc_id``.
    """
    named = _grouped(documents, keep, width, percent)
    least = named.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    return named.join(least, "group", "left").select(
        *keep, "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Each document with the group of those that share 85 % of their four-word shingles, link by link."""
    return similar_groups(table(spark, base, "documents"), ["doc_id"], width=4, percent=85)


def without_near_copies(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of similar ones: that with the smallest id.  Texts without words all stay.

    Other columns are kept, whatever their names.
    """
    return with_neutral_names(documents, ("doc_id", "text"), lambda rows: _one_per_group(rows, width, percent))


def _one_per_group(documents: DataFrame, width: int, percent: int) -> DataFrame:
    keyed = documents.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = _grouped(keyed, ["doc_id", "_row"], width, percent).where("group is not null")
    kept = groups.groupBy("group").agg(F.min_by("_row", F.struct("doc_id", "_row")).alias("_row")).select("_row")
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return (keyed.where(has_words).join(kept, "_row").dropDuplicates(["_row"]).select(*documents.columns)
            .union(documents.where(~has_words)))
