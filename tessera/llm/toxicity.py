"""Toxicity by logistic regression over hashed word n-grams and skip-grams, fitted with FTRL-proximal.

Features are the words of a text, its word pairs, and its pairs with one word
between.  FTRL-proximal gives every feature its own learning rate, and its L1
term keeps the weights of all but a few features at zero, so the weights that
go to the executors are small.

The learning rate and the strength of the L1 term are chosen by cross-validation
among the labelled texts that the model may learn from.

Null and empty texts have no features: their score is the bare intercept's.
Repeated words count once.  Without labelled texts every score is close to 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.scoring import append, fold, labelled_texts, sigmoid
from tessera.llm.tables import table
from tessera.llm.text import LOWER, SpanHasher, mix, word_spans

BITS = 20
CHOICES = [{"alpha": alpha, "l1": l1} for alpha, l1 in product((2.0, 8.0), (10.0, 30.0))]
LETTERS = np.ones(256, dtype=bool)
LETTERS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed features of a batch of texts, and the text that each belongs to."""
    first, last, ends = word_spans(data, offsets, LETTERS)
    words = SpanHasher(LOWER[data]).spans(first, last)
    own = np.repeat(np.arange(len(offsets) - 1), np.diff(ends))
    features, owners = [words], [own]
    for gap in (1, 2):
        within = own[:-gap] == own[gap:]
        features.append(mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])[within])
        owners.append(own[:-gap][within])
    return np.concatenate(features) >> np.uint64(64 - BITS), np.concatenate(owners)


def fit(examples: list[np.ndarray], labels: np.ndarray, passes: int = 8, alpha: float = 2.0, beta: float = 1.0,
        l1: float = 10.0, l2: float = 0.0) -> tuple[np.ndarray, np.ndarray, float]:
    """Indices and values of the weights that are not zero, and the intercept.

    An example moves ``z`` by less than 1 while a weight is zero, so features met
    no more than ``l1`` times in all passes keep the weight zero and are left out.
    """
    met = np.bincount(np.concatenate([np.zeros(0, dtype=np.uint32), *examples]), minlength=1 << BITS)
    used = met * passes > l1
    names = np.argsort(-met, kind="stable")[: used.sum()]  # frequent features lie together, which is kind to caches
    place = np.empty(1 << BITS, dtype=np.int64)
    place[names] = np.arange(len(names))
    examples = [np.sort(place[x[used[x]]]) for x in examples]
    bias = len(names)
    z, n = np.zeros(bias + 1), np.zeros(bias + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        rate = (beta + np.sqrt(n[at])) / alpha + l2
        bound = np.where(at == bias, 0.0, l1)
        return np.where(np.abs(z[at]) <= bound, 0.0, -(z[at] - np.sign(z[at]) * bound) / rate)

    order = np.random.default_rng(11)
    for _ in range(passes):
        for i in order.permutation(len(examples)):
            at = examples[i]
            before = z[at]
            heavy = np.append(at[np.abs(before) > l1], bias)
            w = weights(heavy)
            error = sigmoid(w.sum()) - labels[i]
            step = (np.sqrt(n[heavy] + error * error) - np.sqrt(n[heavy])) / alpha
            z[at] = before + error
            z[bias] += error
            z[heavy] -= step * w
            n[at] += error * error
            n[bias] += error * error
    every = weights(np.arange(bias + 1))
    kept = np.flatnonzero(every[:-1])
    return names[kept], every[kept], float(every[-1])


def choose_settings(spark: SparkSession, examples: list[np.ndarray], labels: np.ndarray,
                    choices: list[dict[str, float]] = CHOICES, folds: int = 2) -> dict[str, float]:
    """The settings whose models have the least log loss on examples that they did not learn from.

    Each model is fitted in a task of its own.  Equal examples share a fold.
    """
    fold_of = np.array([crc32(x.tobytes()) % folds for x in examples])

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            losses = []
            for job in batch["id"]:
                left_out = fold_of == job % folds
                kept, values, start = fit([examples[i] for i in np.flatnonzero(~left_out)], labels[~left_out],
                                          **choices[job // folds])
                dense = np.zeros(1 << BITS)
                dense[kept] = values
                chance = sigmoid(np.array([start + dense[examples[i]].sum() for i in np.flatnonzero(left_out)]))
                losses.append(-np.log(np.where(labels[left_out] == 1, chance, 1 - chance)).sum())
            yield pd.DataFrame({"choice": batch["id"] // folds, "loss": losses})

    jobs = spark.range(0, len(choices) * folds, 1, len(choices) * folds)
    losses = jobs.mapInPandas(judge, "choice long, loss double").toPandas().groupby("choice")["loss"].sum()
    return choices[int(losses.idxmin())]


class ToxicityModel:
    def __init__(self, examples: list[np.ndarray], labels: np.ndarray, **settings: float):
        self.kept, self.values, self.start = fit(examples, labels, **settings)
        if not examples:
            self.start = -np.inf

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        dense = np.zeros(1 << BITS)
        dense[self.kept] = self.values
        features, own = grams(data, offsets)
        heavy = dense[features] != 0
        cells = np.unique(own[heavy].astype(np.uint64) << np.uint64(BITS) | features[heavy])
        total = np.bincount((cells >> np.uint64(BITS)).astype(np.int64),
                            dense[cells & np.uint64((1 << BITS) - 1)], len(offsets) - 1)
        return sigmoid(self.start + total)


def train(documents: DataFrame, labels: DataFrame, label: str = "toxic", per_label: int = 4_000) -> ToxicityModel:
    """Learn from about ``per_label`` documents of each label at most, with settings chosen among them."""
    def features(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        found, own = grams(data, offsets)
        return [pa.array([np.unique(found[own == i]).astype(np.uint32).tobytes() for i in range(len(offsets) - 1)],
                         pa.binary())]

    sample = labelled_texts(documents, labels, label, per_label)
    rows = append(sample, ["label"], F.col("text"), "x binary", features).toPandas()
    examples, marks = [np.frombuffer(v, dtype=np.uint32) for v in rows["x"]], rows["label"].to_numpy(dtype=float)
    settings = choose_settings(documents.sparkSession, examples, marks) if examples else {}
    return ToxicityModel(examples, marks, **settings)


def assess(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: toxic likelier) of every document."""
    return append(documents, ["doc_id"], F.col("text"), "score double",
                  lambda data, offsets: [pa.array(model.predict(data, offsets))])


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity score of every document, by a model that never saw the labels of the held-out fifth."""
    documents, labels = table(spark, base, "documents"), table(spark, base, "labels")
    model = train(documents, labels.where(fold(F.col("doc_id"), 5) != 0))
    return assess(documents, model).select(
        "doc_id", F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(True)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
