"""Language identification in two steps: the language family first, then the language within it.

Texts become frequencies of hashed byte trigrams (lower-cased, other signs as
blanks).  Linear support vector machines, one per pair, vote on the family; then
those of the family's own language pairs vote on the language.

Texts that are null or hold no letter are ``und`` with score 0.  Training needs
at least one labelled text; with one language, every text with letters gets it.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.scoring import append, bounded_sample, fold, sigmoid
from tessera.llm.tables import table, with_neutral_names

#: ISO 639-1 codes by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "an ca co es fr gl it la oc pt ro sc",
    "slavic": "be bg bs cs hr mk pl ru sh sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu se",
    "turkic": "az ba kk ky tk tr tt ug uz",
    "iranian": "fa ku ps tg",
    "indic": "as bn gu hi mr ne or pa sa sd si ur",
    "semitic": "am ar he mt ti",
    "malayic": "id jv ms su tl",
    "sinitic": "yue zh",
}
WIDTH = 4096
LETTERS = np.full(256, 0x20, dtype=np.uint32)
LETTERS[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = [*range(0x61, 0x7B), *range(0x80, 0x100)]

Machines = dict[tuple[str, str], tuple[np.ndarray, float]]


def trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of square-rooted trigram frequencies per text, so that every row has length 1 (or 0)."""
    n = len(offsets) - 1
    letters = LETTERS[data]
    own = np.repeat(np.arange(n), np.diff(offsets))
    code = (letters[:-2] * np.uint32(0x9E3779B1) ^ letters[1:-1] * np.uint32(0x85EBCA77)
            ^ letters[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F) >> np.uint32(20)
    whole = (own[:-2] == own[2:]) & ((letters[:-2] != 0x20) | (letters[1:-1] != 0x20))
    counts = np.bincount(own[:-2][whole] * WIDTH + code[whole], minlength=n * WIDTH).reshape(n, WIDTH)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def train_machine(x: np.ndarray, y: np.ndarray, strength: float = 1e-4, steps: int = 120) -> tuple[np.ndarray, float]:
    """A linear machine for labels -1 and 1: squared hinge loss, both labels weighed alike, accelerated gradient."""
    weight = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    w = np.zeros(x.shape[1] + 1, dtype=np.float32)
    ahead, t = w.copy(), 1.0
    for _ in range(steps):
        short = np.maximum(0, 1 - y * (x @ ahead[:-1] + ahead[-1])) * weight * y
        slope = np.append(x.T @ short, short.sum()) * -2
        slope[:-1] += strength * ahead[:-1]
        new, t_new = (ahead - 0.24 * slope).astype(np.float32), (1 + (1 + 4 * t * t) ** 0.5) / 2
        ahead, w, t = new + (t - 1) / t_new * (new - w), new, t_new
    return w[:-1], float(w[-1])


def vote(x: np.ndarray, classes: list[str], machines: Machines) -> tuple[np.ndarray, np.ndarray]:
    """The class with most pairwise wins per row (ties: the larger summed margin), and its confidence."""
    total = np.zeros((len(x), len(classes)))
    for (a, b), (w, bias) in machines.items():
        margin = x @ w + bias
        i, j = classes.index(a), classes.index(b)
        total[:, i] += np.tanh(margin) * 0.01 + (margin > 0)
        total[:, j] += np.tanh(-margin) * 0.01 + (margin <= 0)
    best = total.argmax(axis=1)
    sure = np.ones(len(x))
    for (a, b), (w, bias) in machines.items():
        side = np.where(best == classes.index(a), 1.0, np.where(best == classes.index(b), -1.0, 0.0))
        sure = np.where(side != 0, np.minimum(sure, sigmoid(4 * side * (x @ w + bias))), sure)
    return best, sure


class LanguageModel:
    """Pairwise machines between families, and between the languages of each family."""

    def __init__(self, x: np.ndarray, languages: np.ndarray):
        family = {code: name for name, codes in FAMILIES.items() for code in codes.split()}
        self.members: dict[str, list[str]] = {}
        for language in sorted(set(languages)):
            self.members.setdefault(family.get(language, language), []).append(language)
        of = np.array([family.get(language, language) for language in languages])
        self.families = sorted(self.members)
        self.between = self._pairs(x, of, self.families)
        self.within = {name: self._pairs(x, languages, members) for name, members in self.members.items()}

    @staticmethod
    def _pairs(x: np.ndarray, labels: np.ndarray, classes: list[str]) -> Machines:
        out = {}
        for a, b in combinations(classes, 2):
            rows = (labels == a) | (labels == b)
            out[a, b] = train_machine(x[rows].astype(np.float32), np.where(labels[rows] == a, 1, -1).astype(np.float32))
        return out

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not self.families:
            return np.full(len(x), "und", dtype=object), np.zeros(len(x))
        best, sure = vote(x, self.families, self.between)
        names = np.empty(len(x), dtype=object)
        for i, family in enumerate(self.families):
            rows = best == i
            if rows.any():
                member, certain = vote(x[rows], self.members[family], self.within[family])
                names[rows] = np.array(self.members[family], dtype=object)[member]
                sure[rows] = np.minimum(sure[rows], certain)
        return names, sure


def train(labelled: DataFrame, per_language: int = 800) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``per_language`` texts of each language at most.

    Without any such text, the model answers ``und`` to everything.
    """
    sample = bounded_sample(labelled.where("lang is not null and text is not null"), "lang", per_language)

    def vectors(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        return [pa.array([row.tobytes() for row in trigrams(data, offsets).astype(np.float16)], pa.binary())]

    rows = append(sample, ["lang"], F.lower("text"), "x binary", vectors).toArrow()
    x = np.array([np.frombuffer(v.as_buffer(), dtype=np.float16) for v in rows["x"]], np.float16).reshape(-1, WIDTH)
    return LanguageModel(x, np.array(rows["lang"].to_pylist(), dtype=object))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents with ``lang_pred`` and ``score``."""

    def score(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        names, sure = model.predict(trigrams(data, offsets))
        return [pa.array(names, pa.string()), pa.array(sure, pa.float64())]

    lettered = documents.withColumn("_lettered", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    scored = append(lettered, lettered.columns, F.lower("text"), "_lang string, _sure double", score)
    return scored.select(*documents.columns, F.when(F.col("_lettered"), F.col("_lang")).otherwise("und").alias("lang_pred"),
                         F.when(F.col("_lettered"), F.col("_sure")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document, by a model that never saw the held-out fifth."""
    documents = table(spark, base, "documents")
    model = train(documents.where(fold(F.col("doc_id"), 5) != 0))
    return identify(documents.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(True)).alias("held_out"), "lang_pred", "score")


def texts_in_known_languages(documents: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Documents with a recognised language; those without any letter, or below ``least_score``, go.

    Other columns are kept, whatever their names.
    """
    model = train(documents.select("doc_id", "text", "lang"))

    def known(rows: DataFrame) -> DataFrame:
        found = identify(rows, model)
        return found.where((F.col("lang_pred") != "und") & (F.col("score") >= least_score)).select(*rows.columns)

    return with_neutral_names(documents, ("text",), known)
