"""Point-in-polygon matching through the cell index.

Every function takes a point table with ``_lon``/``_lat`` columns (see
:mod:`tessera.operators.prepare`) and a :class:`~tessera.operators.index.GridIndex`.
The point side keeps its partitioning when the index is broadcast; otherwise
both sides are shuffled once on the integer cell key, rows without a location
are spread over many keys, and adaptive execution splits cells that hold a
large share of the points (exact copies of a row included).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import geohash as gh
from tessera.functions import geometry as geo
from tessera.operators.index import GridIndex

CANDS = "_grids"
# Rows without a location are spread over this many negative keys in a
# shuffled join; no index cell is negative, so they still match nothing.
NULL_SPREAD = 4096


def _entry_corners(g: Column) -> list[tuple[Column, Column]]:
    return [(g[f"x{i}"], g[f"y{i}"]) for i in range(4)]


def entry_in_box(g: Column, px: Column, py: Column) -> Column:
    """The point lies in the entry's closed bounding box."""
    return (px >= g["minx"]) & (px <= g["maxx"]) & (py >= g["miny"]) & (py <= g["maxy"])


def entry_contains(g: Column, px: Column, py: Column) -> Column:
    """The entry's grid strictly contains the point; the box test runs first and short-circuits."""
    return entry_in_box(g, px, py) & geo.contains(px, py, _entry_corners(g))


def _attach(points: DataFrame, index: GridIndex, lon: str, lat: str, salt: Column, out: str) -> DataFrame:
    keyed = gh.with_cell_key(points, lon, lat, index.bits)
    if not index.broadcast:
        keyed = keyed.withColumn("_cell", F.coalesce(F.col("_cell"), salt))
    return keyed.join(index.table().withColumnRenamed(CANDS, out), "_cell", "left").drop("_cell")


def attach_candidates(points: DataFrame, index: GridIndex, lon: str = "_lon", lat: str = "_lat") -> DataFrame:
    """Left-join each point row to the grids it may lie in (``_grids``, null or empty when none).

    These are the grids of its cell, and those of its coarser cells when some grids are filed there.
    """
    # A shuffle would send every null key to one task; a hash of the row's
    # own values spreads them (deterministically, so retried tasks agree).
    salt = -1 - F.pmod(F.xxhash64(*[F.col(c) for c in points.columns]), F.lit(NULL_SPREAD))
    joined = _attach(points, index, lon, lat, salt, CANDS)
    if not index.coarser:
        return joined
    parts = [f"_coarser{i}" for i in range(len(index.coarser))]
    for coarser, part in zip(index.coarser, parts, strict=True):
        joined = _attach(joined, coarser, lon, lat, salt, part)
    lists = F.filter(F.array(CANDS, *parts), lambda found: found.isNotNull())
    return joined.withColumn(CANDS, F.sort_array(F.flatten(lists))).drop(*parts)


def containing(lon: str = "_lon", lat: str = "_lat") -> Column:
    """Entries of ``_grids`` that strictly contain the point, in ``grid_code`` order."""
    px, py = F.col(lon), F.col(lat)
    return F.filter(F.col(CANDS), lambda g: entry_contains(g, px, py))


def first_code(lon: str = "_lon", lat: str = "_lat") -> Column:
    """The smallest containing ``grid_code``, or null."""
    return F.get(containing(lon, lat), 0).getField("grid_code")


def first_entry(lon: str = "_lon", lat: str = "_lat") -> Column:
    return F.get(containing(lon, lat), 0)


def all_codes(lon: str = "_lon", lat: str = "_lat") -> Column:
    return F.transform(containing(lon, lat), lambda g: g["grid_code"])


def assign_first(points: DataFrame, index: GridIndex, out: str = "grid_code", empty: str | None = "",
                 lon: str = "_lon", lat: str = "_lat", with_district: str | None = None) -> DataFrame:
    """Append the smallest containing grid's code to every point row (``empty`` when none).

    One output row per input row; copies stay copies.  The match is exploded
    rather than projected, because Spark would repeat a projected containment
    test in every filter on its result.
    """
    cand = attach_candidates(points, index, lon, lat)
    first = cand.withColumn("_first", F.explode_outer(F.slice(containing(lon, lat), 1, 1)))
    code = F.col("_first.grid_code")
    cols = {out: F.coalesce(code, F.lit(empty)) if empty is not None else code}
    if with_district:
        cols[with_district] = F.col("_first.district_code")
    return first.withColumns(cols).drop(CANDS, "_first")


def pairs(points: DataFrame, index: GridIndex, keep: Column | None = None,
          lon: str = "_lon", lat: str = "_lat") -> DataFrame:
    """One row per (point row, candidate grid) with the grid entry as ``_g``.

    ``keep`` filters the candidates (a function of the entry ``g``); by default
    only containing grids are kept.
    """
    cand = attach_candidates(points, index, lon, lat)
    px, py = F.col(lon), F.col(lat)
    pred = keep if keep is not None else (lambda g: entry_contains(g, px, py))
    return cand.withColumn("_g", F.explode(F.filter(F.col(CANDS), pred))).drop(CANDS)
