"""Turn raw and typed store and grid tables into point and polygon tables.

Two normal forms are used by every matching job:

* a **point table**: the input columns plus ``_lon`` and ``_lat`` (null when the
  location is invalid or missing);
* a **polygon table**: ``grid_code``, ``district_code``, the four corners as
  ``x0, y0 .. x3, y3`` in ring order, the centre as ``cx, cy`` and
  ``corners_valid``.

Raw grids list corners as left_down, right_down, right_up, left_up; typed grids
as down_left, down_right, up_right, up_left.  Both become the same ring.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import geometry as geo
from tessera.functions.coords import point_struct, with_parsed

RAW_CORNERS = ("left_down", "right_down", "right_up", "left_up")
TYPED_CORNERS = ("down_left", "down_right", "up_right", "up_left")

POLY_COLS = ["grid_code", "district_code", "x0", "y0", "x1", "y1", "x2", "y2", "x3", "y3",
             "cx", "cy", "corners_valid"]


def corner_columns(prefix: str = "") -> list[tuple[Column, Column]]:
    return [(F.col(f"{prefix}x{i}"), F.col(f"{prefix}y{i}")) for i in range(4)]


def points_from_text(df: DataFrame, text_col: str = "location", order: str = "lonlat",
                     lon: str = "_lon", lat: str = "_lat", reason: str | None = "_reason") -> DataFrame:
    """Add parsed longitude and latitude (and optionally the reason) for ``text_col``."""
    parsed = with_parsed(df, {text_col: "_pp_"}, order=order, reason=bool(reason))
    renames = {"_pp_lon": lon, "_pp_lat": lat}
    if reason:
        renames["_pp_reason"] = reason
    return parsed.withColumnsRenamed(renames)


def points_from_struct(df: DataFrame, struct_col: str = "location",
                       lon: str = "_lon", lat: str = "_lat") -> DataFrame:
    """Add ``_lon``/``_lat`` from a ``struct<lat, lon>`` column; null when it or a field is null.

    Coordinates that are not finite numbers are treated as missing.
    """
    s = F.col(struct_col)
    x, y = s.getField("lon"), s.getField("lat")
    ok = s.isNotNull() & x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
    return df.withColumns({lon: F.when(ok, x), lat: F.when(ok, y)})


def polygons_from_text(grid_info: DataFrame) -> DataFrame:
    """Polygon table from raw corner text; a grid with any invalid corner gets null corners."""
    texts = {name: f"_p{i}" for i, name in enumerate(RAW_CORNERS)}
    texts["center"] = "_pc"
    staged = with_parsed(grid_info, texts, reason=False, keep=["grid_code", "district_code"])
    valid = None
    for i in range(4):
        term = F.col(f"_p{i}lon").isNotNull()
        valid = term if valid is None else valid & term
    cols = [F.col("grid_code"), F.col("district_code")]
    for i in range(4):
        cols.append(F.when(valid, F.col(f"_p{i}lon")).alias(f"x{i}"))
        cols.append(F.when(valid, F.col(f"_p{i}lat")).alias(f"y{i}"))
    cols += [F.col("_pclon").alias("cx"), F.col("_pclat").alias("cy"), valid.alias("corners_valid")]
    return staged.select(*cols)


def polygons_from_typed(grid_shapes: DataFrame) -> DataFrame:
    """Polygon table from typed corner structs (x = lon, y = lat)."""
    xs = {}
    valid = None
    for i, name in enumerate(TYPED_CORNERS):
        s = F.col(name)
        x, y = s.getField("lon"), s.getField("lat")
        ok = s.isNotNull() & x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
        valid = ok if valid is None else valid & ok
        xs[i] = (x, y)
    cols = [F.col("grid_code"), F.col("district_code")]
    for i in range(4):
        cols.append(F.when(valid, xs[i][0]).alias(f"x{i}"))
        cols.append(F.when(valid, xs[i][1]).alias(f"y{i}"))
    center = F.col("center")
    cx, cy = center.getField("lon"), center.getField("lat")
    cok = center.isNotNull() & cx.isNotNull() & cy.isNotNull()
    cols += [F.when(cok, cx).alias("cx"), F.when(cok, cy).alias("cy"), valid.alias("corners_valid")]
    return grid_shapes.select(*cols)


def rings_with_bbox(polys: DataFrame) -> DataFrame:
    """``grid_code``, ``district_code``, a closed five-point ring and the bounding box."""
    corners = corner_columns()
    pts = [F.struct(x.alias("lon"), y.alias("lat")) for x, y in corners]
    ring = F.when(F.col("corners_valid"), F.array(*pts, pts[0]))
    box = geo.bbox(corners)
    return polys.select(
        "grid_code", "district_code", ring.alias("ring"),
        *[F.when(F.col("corners_valid"), v).alias(k) for k, v in box.items()],
    )


def typed_pois_from_raw(poi_info: DataFrame) -> DataFrame:
    """The typed store form: poi_id, address, location struct<lat, lon>, district_code, grid_code."""
    p = with_parsed(poi_info, {"location": "_p"}, reason=False, keep=["poi_id", "address", "district_code"])
    return p.select(
        "poi_id", "address",
        point_struct(F.col("_plon"), F.col("_plat"), lat_first=True).alias("location"),
        "district_code",
        F.lit(None).cast("string").alias("grid_code"),
    )


TYPED_FROM_RAW = (("up_left", "left_up"), ("down_left", "left_down"), ("down_right", "right_down"),
                  ("up_right", "right_up"), ("center", "center"))


def typed_grids_from_raw(grid_info: DataFrame) -> DataFrame:
    """The typed grid form with corner and centre structs<lat, lon>; no corner order is repaired."""
    texts = {source: f"_{target}_" for target, source in TYPED_FROM_RAW}
    p = with_parsed(grid_info, texts, reason=False, keep=["grid_code", "district_code"])
    out = [F.col("grid_code")]
    for target, _ in TYPED_FROM_RAW:
        out.append(point_struct(F.col(f"_{target}_lon"), F.col(f"_{target}_lat"), lat_first=True).alias(target))
    out.append(F.col("district_code"))
    return p.select(*out)
