"""Grid assignment that recovers positions from badly written coordinate text.

Strict parsing gives up on texts such as ``"121.4;31.2"`` or latitude first.
Here the first two numbers of a text count, whatever separates them, and are
swapped when only that puts them in range.  Rows that still have no point take
that of the store's newest version with one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import match
from tessera.plans import sqlparts as sp
from tessera.plans.common import typed_grid_index
from tessera.sources import tables

NUMBER = r"[+-]?[0-9]+(?:\.[0-9]+)?"


def lenient_points(rows: DataFrame, text: str = "location") -> DataFrame:
    """Add ``_lon`` and ``_lat`` from the first two numbers of the text; null when no order puts them in range."""
    numbers = F.regexp_extract_all(F.col(text), F.lit(f"({NUMBER})"), F.lit(1))
    read = rows.withColumn("_numbers", F.slice(numbers, 1, 2)).withColumns(
        {"_a": F.get("_numbers", 0).cast("double"), "_b": F.get("_numbers", 1).cast("double")})
    a, b = F.col("_a"), F.col("_b")
    straight, swapped = (F.abs(a) <= 180) & (F.abs(b) <= 90), (F.abs(b) <= 180) & (F.abs(a) <= 90)
    return read.withColumns({"_lon": F.when(straight, a).when(swapped, b),
                             "_lat": F.when(straight, b).when(swapped, a)}).drop("_numbers", "_a", "_b")


def recovered_points(poi_info: DataFrame) -> DataFrame:
    """``poi_id``, ``location``, ``_lon``, ``_lat`` and ``source`` ('text', 'version' or null) of every store row.

    Only stores with a row that lacks a point are looked up among the versions.
    """
    rows = lenient_points(poi_info.select("poi_id", "location", "update_time"))
    lost = rows.where("_lon is null").select("poi_id").distinct()
    newest = F.max(F.struct("update_time", (-F.col("_lon")).alias("x"), (-F.col("_lat")).alias("y"))).alias("_known")
    known = rows.where("_lon is not null").join(lost, "poi_id", "left_semi").groupBy("poi_id").agg(newest)
    source = F.when(F.col("_lon").isNotNull(), "text").when(F.col("_known").isNotNull(), "version")
    return rows.join(known, "poi_id", "left").select(
        "poi_id", "location", F.coalesce("_lon", -F.col("_known.x")).alias("_lon"),
        F.coalesce("_lat", -F.col("_known.y")).alias("_lat"), source.alias("source"))


def recovered_grid_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Every raw store row with its position, where that comes from, and the grid that contains it."""
    assigned = match.assign_first(recovered_points(tables.poi_info(spark, base)), typed_grid_index(spark, base))
    return assigned.select("poi_id", "location", F.col("_lon").alias("lon"), F.col("_lat").alias("lat"), "source", "grid_code")


# ---------------------------------------------------------------- reference SQL

RECOVERED_GRID_ASSIGNMENT_SQL = f"""
WITH {sp.TYPED_GRIDS_CTE},
n AS (SELECT row_number() OVER () AS rid, poi_id, location, update_time,
             regexp_extract_all(location, '{NUMBER}') AS t FROM poi_info),
v AS (SELECT *, TRY_CAST(t[1] AS DOUBLE) AS a, TRY_CAST(t[2] AS DOUBLE) AS b FROM n),
own AS (
  SELECT *, CASE WHEN abs(a) <= 180 AND abs(b) <= 90 THEN a WHEN abs(b) <= 180 AND abs(a) <= 90 THEN b END AS x,
         CASE WHEN abs(a) <= 180 AND abs(b) <= 90 THEN b WHEN abs(b) <= 180 AND abs(a) <= 90 THEN a END AS y FROM v),
best AS (SELECT poi_id, x AS bx, y AS b_y FROM own WHERE x IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY poi_id ORDER BY update_time DESC, x, y) = 1),
pts AS (SELECT rid, poi_id, location, coalesce(x, bx) AS px, coalesce(y, b_y) AS py,
               CASE WHEN x IS NOT NULL THEN 'text' WHEN bx IS NOT NULL THEN 'version' END AS source
        FROM own LEFT JOIN best USING (poi_id)),
{sp.pairs_cte('pts')}
SELECT any_value(poi_id), any_value(location), any_value(px), any_value(py), any_value(source),
       coalesce(min(grid_code), '') FROM pts LEFT JOIN hits USING (rid) GROUP BY rid
"""
