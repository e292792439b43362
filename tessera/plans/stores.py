"""Jobs over the raw store rows alone: versions, copies, timestamps and store counts."""

from __future__ import annotations

from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import versions
from tessera.plans import sqlparts as sp
from tessera.sources import tables

DEFAULT_AS_OF = "2018-01-01 00:00:00"
# Store columns each summary reads; its current version is picked among these, so the scan skips the rest.
CITY_COLUMNS = ["city_code", "city_name"]
LIFETIME_COLUMNS = ["brand_id", "on_date", "off_date"]
OPENINGS_COLUMNS = ["on_date", "off_date", "district_code"]
ASOF_COLUMNS = ["brand_id", "location", "status", "on_date", "off_date", "district_code"]


def poi_current_version(spark: SparkSession, base: str) -> DataFrame:
    """The current version (greatest update_time) of every store."""
    return versions.current_versions(tables.poi_info(spark, base))


def duplicate_poi_rows(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows that occur more than once, identical in every column, with their number of copies.

    Grouping by all columns is aggregated partially on the map side, so even a
    row copied very many times never gathers its copies in one task.
    """
    poi = tables.poi_info(spark, base)
    counted = poi.groupBy(*poi.columns).agg(F.count("*").alias("copies"))
    return counted.where(F.col("copies") > 1).select(*poi.columns, F.col("copies").cast("bigint"))


def timestamp_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """One row per raw row and contradiction among its timestamps."""
    poi = tables.poi_info(spark, base)
    issues = F.array(
        F.when(F.col("update_time") < F.col("create_time"), F.lit("updated_before_created")),
        F.when(F.col("off_date") < F.col("on_date"), F.lit("closed_before_opened")),
    )
    flagged = poi.select("poi_id", "update_time", F.explode(F.array_compact(issues)).alias("issue"))
    return flagged


def city_store_counts(spark: SparkSession, base: str) -> DataFrame:
    """Current stores per normalised city name, and how many distinct city codes they carry."""
    cur = versions.current_versions(tables.poi_info(spark, base), columns=CITY_COLUMNS)
    squeezed = F.regexp_replace(F.regexp_replace(F.col("city_name"), r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""),
                                r"[\s\p{Z}]+", " ")

    def fold(names: pd.Series) -> pd.Series:
        return names.map(str.casefold, na_action="ignore")

    # Spark has no case folding, so the few distinct names take it in Python, after their stores are counted.
    names = (cur.select(F.when(F.length(squeezed) > 0, squeezed).alias("name"), "city_code")
             .groupBy("name", "city_code").agg(F.count("*").alias("n")))
    keyed = names.select(F.pandas_udf(fold, "string")("name").alias("city_key"), "city_code", "n")
    return keyed.groupBy("city_key").agg(F.sum("n").cast("bigint").alias("n_stores"),
                                         F.count_distinct("city_code").cast("bigint").alias("n_codes"))


def store_lifetime_by_brand(spark: SparkSession, base: str) -> DataFrame:
    """For closed current stores, per brand: how many and how long they stayed open, in days."""
    cur = versions.current_versions(tables.poi_info(spark, base), columns=LIFETIME_COLUMNS)
    closed = cur.where(F.col("on_date").isNotNull() & F.col("off_date").isNotNull()
                       & (F.col("off_date") >= F.col("on_date")))
    micros = F.unix_micros(F.col("off_date")) - F.unix_micros(F.col("on_date"))
    days = micros.cast("double") / F.lit(86_400_000_000.0)
    return closed.groupBy("brand_id").agg(F.count("*").cast("bigint").alias("n_closed"),
                                          F.avg(days).alias("mean_days"))


def utc_date(column: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(column) / 86_400_000_000).cast("int"))


def store_openings_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Openings and closings of current stores per calendar month and recorded district."""
    cur = versions.current_versions(tables.poi_info(spark, base), columns=OPENINGS_COLUMNS)
    events = cur.select("district_code", F.explode(F.array(
        F.struct(F.trunc(utc_date("on_date"), "month").alias("month"), F.lit(1).alias("o"), F.lit(0).alias("c")),
        F.struct(F.trunc(utc_date("off_date"), "month").alias("month"), F.lit(0).alias("o"), F.lit(1).alias("c")),
    )).alias("e")).where(F.col("e.month").isNotNull())
    return events.groupBy(F.col("e.month").alias("month"), "district_code").agg(
        F.sum("e.o").cast("bigint").alias("n_opened"), F.sum("e.c").cast("bigint").alias("n_closed"))


def active_stores_asof(spark: SparkSession, base: str, t: str = DEFAULT_AS_OF) -> DataFrame:
    """Stores open at moment ``t`` according to the latest version written by then."""
    moment = datetime.fromisoformat(t)
    at = F.lit(moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc))
    snap = versions.versions_as_of(tables.poi_info(spark, base), at, columns=ASOF_COLUMNS)
    open_then = ((F.col("status") == 1) & F.col("on_date").isNotNull() & (F.col("on_date") <= at)
                 & (F.col("off_date").isNull() | (F.col("off_date") > at)))
    return snap.where(open_then).select("poi_id", "brand_id", "district_code", "location")


# ---------------------------------------------------------------- reference SQL

_ALL = ("poi_id, name, city_code, city_name, address, brand_id, store_type_id, location, status, "
        "create_time, update_time, state, on_date, off_date, district_code")

# Current version of every store.
POI_CURRENT_VERSION_SQL = f"WITH {sp.current_cte()} SELECT {_ALL} FROM cur"

# Distinct rows occurring more than once.
DUPLICATE_POI_ROWS_SQL = f"""
SELECT {_ALL}, count(*) AS copies FROM poi_info GROUP BY ALL HAVING count(*) > 1
"""

TIMESTAMP_ANOMALIES_SQL = """
SELECT poi_id, update_time, 'updated_before_created' AS issue FROM poi_info WHERE update_time < create_time
UNION ALL
SELECT poi_id, update_time, 'closed_before_opened' FROM poi_info WHERE off_date < on_date
"""

CITY_STORE_COUNTS_SQL = f"""
WITH {sp.current_cte(columns=CITY_COLUMNS)},
k AS (SELECT *, lower(regexp_replace({sp.trimmed('city_name')}, '[\\s\\p{{Z}}]+', ' ', 'g')) AS ck FROM cur)
SELECT CASE WHEN length(ck) > 0 THEN ck END AS city_key, count(*) AS n_stores,
       count(DISTINCT city_code) AS n_codes
FROM k GROUP BY 1
"""

STORE_LIFETIME_BY_BRAND_SQL = f"""
WITH {sp.current_cte(columns=LIFETIME_COLUMNS)}
SELECT brand_id, count(*) AS n_closed,
       avg((epoch_us(off_date) - epoch_us(on_date)) / 86400000000.0) AS mean_days
FROM cur WHERE on_date IS NOT NULL AND off_date IS NOT NULL AND off_date >= on_date
GROUP BY brand_id
"""

STORE_OPENINGS_BY_MONTH_SQL = f"""
WITH {sp.current_cte(columns=OPENINGS_COLUMNS)},
e AS (
  SELECT CAST(date_trunc('month', on_date) AS DATE) AS month, district_code, 1 AS o, 0 AS c
  FROM cur WHERE on_date IS NOT NULL
  UNION ALL
  SELECT CAST(date_trunc('month', off_date) AS DATE), district_code, 0, 1 FROM cur WHERE off_date IS NOT NULL
)
SELECT month, district_code, sum(o) AS n_opened, sum(c) AS n_closed FROM e GROUP BY month, district_code
"""

ACTIVE_STORES_ASOF_SQL = f"""
WITH snap AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY poi_id ORDER BY update_time DESC,
      brand_id DESC NULLS LAST, location DESC NULLS LAST, status DESC NULLS LAST,
      on_date DESC NULLS LAST, off_date DESC NULLS LAST, district_code DESC NULLS LAST) AS rn
    FROM poi_info WHERE update_time <= TIMESTAMP '{DEFAULT_AS_OF}') WHERE rn = 1
)
SELECT poi_id, brand_id, district_code, location FROM snap
WHERE status = 1 AND on_date IS NOT NULL AND on_date <= TIMESTAMP '{DEFAULT_AS_OF}'
  AND (off_date IS NULL OR off_date > TIMESTAMP '{DEFAULT_AS_OF}')
"""
