"""Building blocks shared by the query plans: parsed tables, indexes and assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import index as idx
from tessera.operators import match, prepare, versions
from tessera.sources import tables
from tessera.storage import fresh_path


def raw_grid_index(spark: SparkSession, base: str, candidates: str = "cover", bits: int = idx.DEFAULT_BITS,
                   grid_info: DataFrame | None = None) -> idx.GridIndex:
    grids = grid_info if grid_info is not None else tables.grid_info(spark, base)
    return idx.build_index(prepare.polygons_from_text(grids), bits=bits, candidates=candidates)


def typed_grid_index(spark: SparkSession, base: str, candidates: str = "cover",
                     bits: int = idx.DEFAULT_BITS) -> idx.GridIndex:
    return idx.build_index(prepare.polygons_from_typed(tables.grid_shapes(spark, base)),
                           bits=bits, candidates=candidates)


def assign_raw_rows(poi: DataFrame, index: idx.GridIndex, out: str = "grid_code", empty: str | None = "",
                    with_district: str | None = None) -> DataFrame:
    """Raw store rows with the smallest containing grid code appended (``empty`` when none)."""
    pts = prepare.points_from_text(poi, reason=None)
    assigned = match.assign_first(pts, index, out=out, empty=empty, with_district=with_district)
    extra = [out] + ([with_district] if with_district else [])
    return assigned.select(*poi.columns, *extra)


def write_table(df: DataFrame, spark: SparkSession, job: str, path: str | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet to ``path`` (a fresh shared path by default) and read it back."""
    target = path or fresh_path(spark, job)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    back = spark.read.schema(df.schema).parquet(target)
    return back.select(*df.columns)
