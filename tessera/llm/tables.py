"""Reading the text tables and keeping intermediate tables where every executor finds them."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from tessera.storage import fresh_path


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back: later steps start there, not at its source."""
    spark = df.sparkSession
    path = fresh_path(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(name: str, columns: Collection[str]) -> str:
    """``name``, with underscores in front until no column has it (upper and lower case count as equal)."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_neutral_names(documents: DataFrame, known: Collection[str],
                       step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``step`` while all columns but ``known`` have neutral names, so that none clashes with names it uses."""
    neutral = [c if c in known else f"_column{i}" for i, c in enumerate(documents.columns)]
    result = step(documents.toDF(*neutral))
    names = dict(zip(neutral, documents.columns, strict=True))
    return result.toDF(*[names.get(c, c) for c in result.columns])
