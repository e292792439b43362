"""Grid assignment of store rows: the core jobs of the library.

``store_grid_assignment`` gives every raw store row the code of the grid that
strictly contains its location (the smallest code when grids overlap, the
empty string when none does or the location is invalid) and writes the result.
``store_grid_assignment_center`` does the same with the original, lossy
candidate rule: only grids whose centre shares the point's 6-character
geohash cell are tried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import index as idx
from tessera.operators import match, versions
from tessera.plans import sqlparts as sp
from tessera.plans.common import assign_raw_rows, raw_grid_index, write_table
from tessera.sources import tables


def assign_stores(poi_info: DataFrame, grid_info: DataFrame, candidates: str = "cover",
                  bits: int = idx.DEFAULT_BITS) -> DataFrame:
    """Every store row with ``grid_code`` appended; one output row per input row.

    ``bits`` is the precision of the cells; it decides which grids are found only when ``candidates`` is "center".
    """
    spark = poi_info.sparkSession
    index = raw_grid_index(spark, "", candidates=candidates, bits=bits, grid_info=grid_info)
    return assign_raw_rows(poi_info, index)


def store_grid_assignment(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Assign grids to all raw store rows and write the assignment table."""
    result = assign_stores(tables.poi_info(spark, base), tables.grid_info(spark, base))
    return write_table(result, spark, "store_grid_assignment", output)


def store_grid_assignment_center(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Assign grids with the centre-cell candidate rule and write the assignment table."""
    result = assign_stores(tables.poi_info(spark, base), tables.grid_info(spark, base), candidates="center")
    return write_table(result, spark, "store_grid_assignment_center", output)


# Store columns the open-store listing reads; the current version is picked among these.
OPEN_STORE_COLUMNS = ["name", "brand_id", "location", "status", "off_date", "district_code"]


def open_store_grid_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Stores open now (latest version, status 1, no closing date) with their grid code."""
    cur = versions.current_versions(tables.poi_info(spark, base), columns=OPEN_STORE_COLUMNS)
    cur = cur.where(versions.is_open())
    index = raw_grid_index(spark, base)
    assigned = assign_raw_rows(cur, index)
    return assigned.select("poi_id", "name", "brand_id", "district_code", "location", "grid_code")


def preview(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The ``n`` grid rows with the smallest codes: a quick, checkable look at the map."""
    return tables.grid_info(spark, base).orderBy(F.col("grid_code")).limit(n)


def preview_stores(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The ``n`` store rows with the smallest ids and update times."""
    return tables.poi_info(spark, base).orderBy("poi_id", "update_time").limit(n)


_POI_COLS = ("poi_id, name, city_code, city_name, address, brand_id, store_type_id, location, status, "
             "create_time, update_time, state, on_date, off_date, district_code")

# Every raw store row with the smallest containing grid's code, '' when none (brute force).
STORE_GRID_ASSIGNMENT_SQL = f"""
WITH {sp.RAW_GRIDS_CTE}, {sp.assigned_cte('poi_info')}
SELECT {_POI_COLS}, coalesce(grid_code, '') AS grid_code FROM assigned
"""

# The same with only grids whose centre shares the point's 6-character cell as candidates.
STORE_GRID_ASSIGNMENT_CENTER_SQL = f"""
WITH {sp.RAW_GRIDS_CTE},
pts AS (
  SELECT row_number() OVER () AS rid, s.*, {sp.lon('s.location')} AS px, {sp.lat('s.location')} AS py
  FROM poi_info s
), hits AS (
  SELECT p.rid, min(g.grid_code) AS grid_code
  FROM pts p JOIN grids g
    ON {sp.geohash_sql('p.px', 'p.py', 30)} = {sp.geohash_sql('g.cx', 'g.cy', 30)}
  WHERE {sp.contains('p.px', 'p.py', sp.CORNERS)}
  GROUP BY p.rid
)
SELECT {_POI_COLS}, coalesce(h.grid_code, '') AS grid_code FROM pts LEFT JOIN hits h USING (rid)
"""

# Open current stores with their grid code.
OPEN_STORE_GRID_ASSIGNMENT_SQL = f"""
WITH {sp.RAW_GRIDS_CTE}, {sp.current_cte(columns=OPEN_STORE_COLUMNS)}, {sp.assigned_cte('cur')}
SELECT poi_id, name, brand_id, district_code, location, coalesce(grid_code, '') AS grid_code
FROM assigned WHERE status = 1 AND off_date IS NULL
"""

# The five grid rows with the smallest codes.
PREVIEW_SQL = "SELECT * FROM grid_info ORDER BY grid_code LIMIT 5"
