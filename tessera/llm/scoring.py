"""What the text classifiers share: bounded training samples and scoring of every document in batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm.text import slices


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``; null for a null id."""
    return F.crc32(doc_id.cast("string")) % folds


def bounded_sample(rows: DataFrame, label: str, per_label: int, seed: int = 5) -> DataFrame:
    """About ``per_label`` rows of each label at most, chosen by a hash of ``doc_id`` and so the same in each run."""
    counts = rows.groupBy(label).count().collect()
    share = F.lit(0.0)
    for value, count in ((r[0], r[1]) for r in counts if r[0] is not None):
        share = F.when(F.col(label) == value, min(1.0, per_label / count)).otherwise(share)
    place = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(place < share)


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of a bounded sample of labelled documents."""
    chosen = bounded_sample(labels.select("doc_id", F.col(label).alias("label")).where("label in (0, 1)"),
                            "label", per_label)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def append(documents: DataFrame, keep: list[str], text: Column, added: str,
           score: Callable[[np.ndarray, np.ndarray], list[pa.Array]]) -> DataFrame:
    """The columns ``keep``, and those of the schema ``added`` that ``score(bytes, offsets)`` computes from ``text``."""
    rows = documents.select(*keep)
    schema = StructType([*rows.schema, *StructType.fromDDL(added)])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches, "_text"):
            kept = batch.columns[: batch.schema.get_field_index("_text")]
            yield pa.RecordBatch.from_arrays([*kept, *score(data, offsets)], names)

    return documents.select(*keep, text.alias("_text")).mapInArrow(run, schema)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))
