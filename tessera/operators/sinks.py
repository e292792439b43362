"""Writers for reports and tables."""

from __future__ import annotations

import logging
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _shared_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as tasks can open it, if it is in a mounted folder and not in a store of another kind."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toUri().getPath() if fs.getUri().getScheme() == "file" else None


def _write_one_file(rows: DataFrame, folder: str, options: dict[str, str]) -> None:
    """Write the kept ``rows`` as one CSV file in the new ``folder``; each task writes its own stretch of the file."""
    lines = rows.select(F.spark_partition_id().alias("part"), F.to_csv(F.struct(*rows.columns), options).alias("line"))
    sizes = lines.groupBy("part").agg(F.sum(F.octet_length("line") + 1).alias("size")).collect()
    starts, end = {}, 0
    for part, size in sorted(sizes):
        starts[part], end = end, end + size
    os.makedirs(folder)
    unfinished = os.path.join(folder, "_unfinished")
    with open(unfinished, "xb") as file:
        file.truncate(end)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(unfinished, "r+b") as file:
            first = True
            for batch in batches:
                if first and batch.num_rows:
                    file.seek(starts[batch["part"][0].as_py()])
                    first = False
                file.writelines(line.encode() + b"\n" for line in batch["line"].to_pylist())
        yield pa.RecordBatch.from_pydict({"done": pa.array([True])})

    lines.mapInArrow(write, "done boolean").count()
    os.rename(unfinished, os.path.join(folder, "part-00000.csv"))
    with open(os.path.join(folder, "_SUCCESS"), "xb"):
        pass


def write_csv_report(df: DataFrame, path: str, files: int = 1, header: bool = False) -> bool:
    """Write ``df`` as headerless CSV in ``files`` part files; returns False (writing nothing) when empty.

    Fails when ``path`` already exists.  The rows are computed once: they are
    persisted for the emptiness check and the write, then released.  A single
    file without a header in a mounted folder is written by all tasks together;
    otherwise the final write runs in ``files`` tasks.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")
    rows = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if rows.isEmpty():
            log.warning("no rows to report; nothing written to %s", path)
            return False
        options = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
        folder = _shared_folder(spark, path)
        if files == 1 and not header and folder:
            _write_one_file(rows, folder, options)
        else:
            rows.repartition(files).write.mode("errorifexists").option("header", header).options(**options).csv(path)
        return True
    finally:
        rows.unpersist()
