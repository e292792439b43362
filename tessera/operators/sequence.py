"""The previous row of the same key, in a total order, without gathering a key in one task.

A window ``lag`` over ``partitionBy(key)`` sorts all rows of a key in one task;
a key holding a large share of the rows (a store with a very long version
history) then stalls one task.  Here the rows are range-partitioned on the full
sort key ``(key, *order)``, so a crowded key is split over several partitions,
and each partition is sorted and shifted by one row in Arrow batches.  The
first row of each partition takes its predecessor from the last row of the
nearest non-empty partition before it: those boundary rows, one per
partition, form a table bounded by the number of partitions, which is
broadcast back.

Range bounds come from a sample, so two evaluations of the same range
exchange may cut the rows differently.  The sorted, numbered partitions are
therefore checkpointed once (to the session's shared checkpoint folder) and
both the shift and the boundary table read that one copy.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.storage import ensure_checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PID = "_seq_pid"
HEAD = "_seq_head"


def _shifter(key: str, cols: list[str], prefix: str):
    """Per-partition function: add ``prefix + c`` (value of the previous row of the same key) for ``cols``.

    Rows arrive sorted; the last row of each batch is carried into the next, so
    only the partition's very first row lacks a predecessor (flagged ``HEAD``).
    """
    def run(batches):
        last = None
        for pdf in batches:
            pdf = pdf.reset_index(drop=True)
            part = pdf[[key] + cols]
            if len(pdf) == 0:
                for c in cols:
                    pdf[prefix + c] = pdf[c]
                pdf[HEAD] = pd.Series(dtype=bool)
                yield pdf
                continue
            first = last is None
            ext = pd.concat([part.iloc[[0]] if first else last, part], ignore_index=True)
            prev = ext.iloc[:-1].reset_index(drop=True)
            same = prev[key].to_numpy() == part[key].to_numpy()
            head = pd.Series(False, index=pdf.index)
            if first:
                same[0] = False
                head.iloc[0] = True
            for c in cols:
                col = prev[c]
                if pd.api.types.is_datetime64_any_dtype(col):
                    pdf[prefix + c] = col.where(same)
                else:
                    pdf[prefix + c] = col.astype(object).where(same, None)
            pdf[HEAD] = head
            last = part.iloc[[-1]]
            yield pdf
    return run


def with_previous(df: DataFrame, key: str, order: list[str], cols: list[str], prefix: str = "prev_",
                  partitions: int | None = None) -> DataFrame:
    """``df`` with ``prefix + c`` for each of ``cols``: the value in the previous row of the same ``key``
    when rows are ordered by ``(key, *order)``; null on each key's first row.

    ``order`` names columns sorted ascending with nulls first; ``cols`` break
    the remaining ties, so rows tied on the whole sort key carry equal values.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = [key] + list(order) + [c for c in cols if c != key and c not in order]
    sort = [F.col(c) for c in names]
    ranged = df.repartitionByRange(n, *sort).sortWithinPartitions(*sort).withColumn(PID, F.spark_partition_id())
    ensure_checkpoint_dir(spark)
    ranged = ranged.checkpoint()
    fields = {f.name: f for f in ranged.schema.fields}
    out_schema = T.StructType(list(ranged.schema.fields)
                              + [T.StructField(prefix + c, fields[c].dataType, True) for c in cols]
                              + [T.StructField(HEAD, T.BooleanType(), False)])
    shifted = ranged.mapInPandas(_shifter(key, cols, prefix), out_schema)

    # The last row of every non-empty partition, and the partition that follows it.
    ends = ranged.groupBy(PID).agg(F.max(F.struct(*sort, *[F.col(c).alias("_v_" + c) for c in cols])).alias("_e"))
    follow = Window.orderBy(PID)
    links = ends.select(F.lead(PID).over(follow).alias(PID), F.col("_e").getField(key).alias("_b_key"),
                        *[F.col("_e").getField("_v_" + c).alias("_b_" + c) for c in cols]).where(F.col(PID).isNotNull())
    joined = shifted.join(F.broadcast(links), PID, "left")
    carry = F.col(HEAD) & (F.col("_b_key") == F.col(key))
    fixed = joined.withColumns({prefix + c: F.when(F.col(HEAD), F.when(carry, F.col("_b_" + c)))
                                .otherwise(F.col(prefix + c)) for c in cols})
    return fixed.select(*df.columns, *[prefix + c for c in cols])
