"""From raw documents to shuffled training shards, one written stage after another.

``run`` applies the stages to the documents of a data folder.  Each stage is
written before the next one reads it, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import decontamination, language, mixing, sharding, similarity
from tessera.llm.tables import stored, table, unused_name

SHARDS = 40
COPY = "mix_copy"  # counts how often the mix takes a document, so that the shuffle can tell its copies apart


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a recognised language; those without letters go."""
    return language.texts_in_known_languages(docs)


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles, link by link."""
    return similarity.without_near_copies(docs, width=5, percent=80)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no ten words of a benchmark item in a row."""
    return decontamination.clean_documents(docs, table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the weights of the sources ask for, its copies numbered."""
    return mixing.mixed_documents(docs, copy=unused_name(COPY, docs.columns))


def shuffled_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in uniformly random order over shards of equal counts."""
    numbered = docs.columns[-1].lstrip("_") == COPY
    return sharding.shuffle_into_shards(docs, SHARDS, copy=docs.columns[-1] if numbered else None)


STAGES = [
    ("language", known_languages),
    ("near copies", one_of_similar),
    ("benchmarks", free_of_benchmarks),
    ("mix", mixed_sources),
    ("shards", shuffled_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``: their columns, with ``shard`` and ``slot``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
