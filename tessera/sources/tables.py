"""Declared schemas and readers of the store and grid tables.

Tables are read with their declared schema, never an inferred one, so a
changed source fails loudly instead of silently changing types.  Timestamps
are microsecond wall-clock values; run sessions with
``spark.sql.session.timeZone=UTC`` so they read back unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOCATION = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])

POI_INFO = T.StructType([
    T.StructField("poi_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("city_code", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("brand_id", T.IntegerType()),
    T.StructField("store_type_id", T.IntegerType()),
    T.StructField("location", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("create_time", T.TimestampType()),
    T.StructField("update_time", T.TimestampType()),
    T.StructField("state", T.IntegerType()),
    T.StructField("on_date", T.TimestampType()),
    T.StructField("off_date", T.TimestampType()),
    T.StructField("district_code", T.IntegerType()),
])

POI_POINTS = T.StructType([
    T.StructField("poi_id", T.LongType()),
    T.StructField("address", T.StringType()),
    T.StructField("location", LOCATION),
    T.StructField("district_code", T.IntegerType()),
    T.StructField("grid_code", T.StringType()),
])

GRID_INFO = T.StructType([
    T.StructField("grid_code", T.StringType()),
    T.StructField("center", T.StringType()),
    T.StructField("left_down", T.StringType()),
    T.StructField("right_down", T.StringType()),
    T.StructField("right_up", T.StringType()),
    T.StructField("left_up", T.StringType()),
    T.StructField("district_code", T.IntegerType()),
])

GRID_SHAPES = T.StructType([
    T.StructField("grid_code", T.StringType()),
    T.StructField("up_left", LOCATION),
    T.StructField("down_left", LOCATION),
    T.StructField("down_right", LOCATION),
    T.StructField("up_right", LOCATION),
    T.StructField("center", LOCATION),
    T.StructField("district_code", T.IntegerType()),
])

SCHEMAS = {
    "poi_info": POI_INFO,
    "poi_points": POI_POINTS,
    "grid_info": GRID_INFO,
    "grid_shapes": GRID_SHAPES,
}

POI_COLUMNS = [f.name for f in POI_INFO.fields]


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{base}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def poi_info(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "poi_info")


def poi_points(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "poi_points")


def grid_info(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "grid_info")


def grid_shapes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "grid_shapes")
