"""District summaries and the district-bucketed layout of the grid map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import index as idx
from tessera.operators import match, prepare
from tessera.plans import sqlparts as sp
from tessera.plans.common import write_table
from tessera.sources import tables
from tessera.storage import fresh_path

# Write tasks per bucket, so one large district does not fall to a single writer.
LAYOUT_SPREAD = 8


def pois_by_district(spark: SparkSession, base: str) -> DataFrame:
    """Typed store points grouped into one sorted list per district (the district-matching lookup)."""
    pts = tables.poi_points(spark, base).where(F.col("district_code").isNotNull())
    key = F.struct(F.col("poi_id"), F.col("location.lat").alias("lat"), F.col("location.lon").alias("lon"),
                   F.col("address"))
    grouped = pts.groupBy("district_code").agg(F.count("*").alias("n_pois"),
                                               F.sort_array(F.collect_list(key)).alias("_sorted"))
    pois = F.transform("_sorted", lambda r: F.struct(r["poi_id"].alias("poi_id"), r["address"].alias("address"),
                                                      r["lat"].alias("lat"), r["lon"].alias("lon")))
    return grouped.select("district_code", F.col("n_pois").cast("bigint"), pois.alias("pois"))


def district_count(spark: SparkSession, base: str) -> DataFrame:
    """The exact number of distinct districts of the typed grid map."""
    grids = tables.grid_shapes(spark, base)
    return grids.agg(F.count_distinct("district_code").cast("bigint").alias("n_districts"))


def district_grid_counts(spark: SparkSession, base: str) -> DataFrame:
    """Grids per district of the raw map, and how many have four valid corners."""
    polys = prepare.polygons_from_text(tables.grid_info(spark, base))
    return polys.groupBy("district_code").agg(F.count("*").cast("bigint").alias("n_grids"),
                                              F.count(F.when(F.col("corners_valid"), 1)).cast("bigint").alias("n_valid"))


def _with_bucket(rows: DataFrame, n: int) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.col("district_code"), F.lit(n)).cast("int"))


def _n_buckets(grid_shapes: DataFrame) -> int:
    return max(int(grid_shapes.agg(F.count_distinct("district_code").alias("n")).first()["n"]), 1)


def district_buckets(grid_shapes: DataFrame) -> DataFrame:
    """The grids with ``bucket = district_code mod n`` (n = distinct districts, >= 1)."""
    return _with_bucket(grid_shapes, _n_buckets(grid_shapes))


def district_layout(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Store the typed grid map partitioned by district bucket; each bucket folder can be read alone."""
    grids = tables.grid_shapes(spark, base)
    keyed = district_buckets(grids)
    placed = keyed.repartition("bucket", F.pmod(F.xxhash64("grid_code"), F.lit(LAYOUT_SPREAD)))
    return write_table(placed, spark, "district_layout", output, partition_by=["bucket"]).select(
        "grid_code", "district_code", "bucket")


def store_by_district(grid_shapes: DataFrame, poi_points: DataFrame, root: str) -> None:
    """Write whole grid and store records to ``root``, both in one folder per district bucket.

    Each bucket is written by several tasks, so that a crowded district does not fall to one.
    """
    n = _n_buckets(grid_shapes)
    for name, rows, key in (("grids", grid_shapes, "grid_code"), ("stores", poi_points, "poi_id")):
        placed = _with_bucket(rows, n).repartition("bucket", F.pmod(F.xxhash64(key), F.lit(LAYOUT_SPREAD)))
        placed.write.mode("errorifexists").partitionBy("bucket").parquet(f"{root.rstrip('/')}/{name}")


def match_stored(spark: SparkSession, root: str, buckets: list[int] | None = None) -> DataFrame:
    """The stored grids with ``n_pois``, the store rows of their district strictly inside them.

    With ``buckets``, only those folders of grids and stores are read.
    """
    def part(name: str, schema: T.StructType) -> DataFrame:
        stored = T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])
        rows = spark.read.schema(stored).parquet(f"{root.rstrip('/')}/{name}")
        return rows if buckets is None else rows.where(F.col("bucket").isin(buckets))

    grids = part("grids", tables.GRID_SHAPES)
    stores = prepare.points_from_struct(part("stores", tables.POI_POINTS)).select("district_code", "_lon", "_lat")
    found = match.pairs(stores, idx.build_index(prepare.polygons_from_typed(grids)), lambda g: (
        g["district_code"] == F.col("district_code")) & match.entry_contains(g, F.col("_lon"), F.col("_lat")))
    counts = found.groupBy(F.col("_g.grid_code").alias("grid_code")).agg(F.count("*").alias("n_pois"))
    return grids.join(counts, "grid_code", "left").withColumn("n_pois", F.coalesce("n_pois", F.lit(0).cast("bigint"))).select(
        *grids.columns, "n_pois")


def district_partitioned_match(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Store grids and stores together by district, then count each grid's stores from the stored parts."""
    root = output or fresh_path(spark, "district_partitioned_match")
    store_by_district(tables.grid_shapes(spark, base), tables.poi_points(spark, base), root)
    return match_stored(spark, root)


# ---------------------------------------------------------------- reference SQL

POIS_BY_DISTRICT_SQL = """
SELECT district_code, count(*) AS n_pois,
       list({'poi_id': poi_id, 'address': address, 'lat': location.lat, 'lon': location.lon}
            ORDER BY poi_id NULLS FIRST, location.lat NULLS FIRST, location.lon NULLS FIRST,
                     address NULLS FIRST) AS pois
FROM poi_points WHERE district_code IS NOT NULL GROUP BY district_code
"""

DISTRICT_COUNT_SQL = "SELECT count(DISTINCT district_code) AS n_districts FROM grid_shapes"

DISTRICT_GRID_COUNTS_SQL = f"""
WITH {sp.RAW_GRIDS_CTE}
SELECT district_code, count(*) AS n_grids,
       count(CASE WHEN lx0 IS NOT NULL AND lx1 IS NOT NULL AND lx2 IS NOT NULL AND lx3 IS NOT NULL THEN 1 END)
         AS n_valid
FROM raw_g GROUP BY district_code
"""

DISTRICT_LAYOUT_SQL = """
SELECT grid_code, district_code,
       CAST(((district_code % n) + n) % n AS INTEGER) AS bucket
FROM grid_shapes, (SELECT greatest(count(DISTINCT district_code), 1) AS n FROM grid_shapes)
"""

DISTRICT_PARTITIONED_MATCH_SQL = f"""
WITH {sp.TYPED_GRIDS_CTE},
pts AS (SELECT row_number() OVER () AS rid, district_code, location.lon AS px, location.lat AS py FROM poi_points),
{sp.pairs_cte('pts')},
c AS (SELECT h.grid_code, count(*) AS n_pois FROM hits h JOIN pts p USING (rid) WHERE p.district_code = h.district_code GROUP BY 1),
n AS (SELECT greatest(count(DISTINCT district_code), 1) AS n FROM grid_shapes)
SELECT s.*, CAST(((district_code % n) + n) % n AS INTEGER) AS bucket, coalesce(n_pois, 0) AS n_pois
FROM grid_shapes s CROSS JOIN n LEFT JOIN c USING (grid_code)
"""
