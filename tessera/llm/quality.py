"""Document quality by a generalised additive model with pairwise interactions.

Each text is described by a few shape figures (lengths, shares of character
kinds, repetition).  Shallow trees, boosted feature after feature in cycles, add
up to one look-up table per feature; the strongest pairs of features get tables
of their own.  A score is the sum of the looked-up values.

Null and empty texts have all figures 0 and get a score like any other text.
With labels of one kind only, every score is near that label; without any, it is 0.5.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.scoring import append, fold, labelled_texts, sigmoid
from tessera.llm.tables import table
from tessera.llm.text import SpanHasher, word_hashes, word_spans

KINDS = ("lower", "upper", "digit", "blank", "line", "stop", "loud", "symbol", "foreign")
KIND = np.full(256, KINDS.index("symbol"), dtype=np.int64)
for _name, _bytes in {"lower": range(0x61, 0x7B), "upper": range(0x41, 0x5B), "digit": range(0x30, 0x3A),
                      "blank": (0x20, 0x09), "line": (0x0A, 0x0D), "stop": b".,;:'\"()-", "loud": b"!?",
                      "foreign": range(0x80, 0x100)}.items():
    KIND[list(_bytes)] = KINDS.index(_name)
NOT_NEWLINE = np.arange(256) == 0x0A
FIGURES = len(KINDS) + 6


def _distinct_share(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.array([len(np.unique(hashes[a:b])) / (b - a) if b > a else 0.0
                     for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)])


def shape(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of figures per text."""
    n, size = len(offsets) - 1, np.diff(offsets)
    own = np.repeat(np.arange(n), size)
    kinds = np.bincount(own * len(KINDS) + KIND[data], minlength=n * len(KINDS)).reshape(n, -1)
    words, word_ends = word_hashes(data, offsets)
    first, last, line_ends = word_spans(data, offsets, NOT_NEWLINE)
    lines = SpanHasher(data).spans(first, last)
    n_words, n_lines = np.diff(word_ends), np.diff(line_ends)
    return np.column_stack([
        np.log1p(size), np.log1p(n_words), kinds / np.maximum(size, 1)[:, None], size / np.maximum(n_words, 1),
        size / np.maximum(n_lines, 1), _distinct_share(words, word_ends), _distinct_share(lines, line_ends)])


def _split(slope: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """The step values of a shallow tree over ordered bins, from each bin's summed slope and weight."""
    step = np.full(len(slope), slope.sum() / (weight.sum() + 1.0))
    if depth and len(slope) > 1:
        left, heavy = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
        gain = left**2 / (heavy + 1.0) + (slope.sum() - left) ** 2 / (weight.sum() - heavy + 1.0)
        at = int(gain.argmax()) + 1
        return np.concatenate([_split(slope[:at], weight[:at], depth - 1), _split(slope[at:], weight[at:], depth - 1)])
    return step


def _split_pair(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree over two features: cut the first once, then each side by the second."""
    rows = _split(slope.sum(axis=1), weight.sum(axis=1), 1)
    at = int(np.flatnonzero(np.diff(rows))[0]) + 1 if np.ptp(rows) else len(rows)
    out = np.zeros_like(slope)
    for part in (slice(0, at), slice(at, None)):
        if slope[part].size:
            out[part] = _split(slope[part].sum(axis=0), weight[part].sum(axis=0), 1)
    return out


class AdditiveModel:
    """Look-up tables per feature and for the strongest pairs, fitted to labels 0 and 1."""

    def __init__(self, x: np.ndarray, y: np.ndarray, bins: int = 32, cycles: int = 120, rate: float = 0.2,
                 pairs: int = 6):
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else c for c in x.T]
        codes, self.bins = self._codes(x), bins
        share = (y.sum() + 0.5) / (len(y) + 1.0)
        self.start = float(np.log(share / (1 - share)))
        self.tables = np.zeros((x.shape[1], bins))
        total = np.full(len(y), self.start)
        for _ in range(cycles):
            for f, code in enumerate(codes):
                total += self._boost(self.tables[f], code, y, total, rate, lambda s, w: _split(s, w, 2))
        left = y - sigmoid(total)
        gain = {}
        for a, b in combinations(range(len(codes)), 2):
            cell = codes[a] // 4 * bins + codes[b] // 4
            gain[a, b] = (np.bincount(cell, left) ** 2 / (np.bincount(cell) + 5.0)).sum()
        self.pairs = sorted(gain, key=gain.get, reverse=True)[:pairs]
        self.pair_tables = np.zeros((len(self.pairs), bins * bins))
        for _ in range(cycles // 4):
            for k, (a, b) in enumerate(self.pairs):
                total += self._boost(self.pair_tables[k], codes[a] * bins + codes[b], y, total, rate, lambda s, w: _split_pair(
                    s.reshape(bins, bins), w.reshape(bins, bins)).ravel())

    @staticmethod
    def _boost(values, code, y, total, rate, tree) -> np.ndarray:
        chance = sigmoid(total)
        step = rate * tree(np.bincount(code, y - chance, len(values)),
                           np.bincount(code, chance * (1 - chance), len(values)))
        values += step
        return step[code]

    def _codes(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, c, side="right") for e, c in zip(self.edges, x.T, strict=True)]

    def predict(self, x: np.ndarray) -> np.ndarray:
        codes = self._codes(x)
        total = self.start + sum(values[code] for values, code in zip(self.tables, codes, strict=True))
        for values, (a, b) in zip(self.pair_tables, self.pairs, strict=True):
            total = total + values[codes[a] * self.bins + codes[b]]
        return sigmoid(total)


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", per_label: int = 15_000) -> AdditiveModel:
    """Learn from about ``per_label`` documents of each label at most."""
    def figures(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        return [pa.array([row.tobytes() for row in shape(data, offsets)], pa.binary())]

    sample = labelled_texts(documents, labels, label, per_label)
    rows = append(sample, ["label"], F.col("text"), "x binary", figures).toPandas()
    x = np.frombuffer(b"".join(rows["x"])).reshape(len(rows), FIGURES)
    return AdditiveModel(x, rows["label"].to_numpy(dtype=float))


def assess(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document."""
    return append(documents, ["doc_id"], F.col("text"), "score double",
                  lambda data, offsets: [pa.array(model.predict(shape(data, offsets)))])


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality score of every document, by a model that never saw the labels of the held-out third."""
    documents, labels = table(spark, base, "documents"), table(spark, base, "labels")
    model = train(documents, labels.where(fold(F.col("doc_id"), 3) != 1))
    return assess(documents, model).select(
        "doc_id", F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(True)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
