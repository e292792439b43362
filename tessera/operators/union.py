"""The boundary of the union of many quadrilaterals, as closed rings.

An edge of a grid belongs to the boundary where no other grid covers it.  Each
pair of grids that meet says which parts of whose edges are covered; what is left
of every edge is a segment with the union on its left.  A segment goes on with the
one that starts where it ends, so the segments form rings: counter-clockwise
around the union, clockwise around its holes.  Rings are told apart by pointer
doubling, in as many steps as the logarithm of the longest ring's length, and no
ring or group of grids has to fit into one task.

Corners of neighbouring grids differ slightly, so edges closer than a tolerance
count as covered and ends closer than a few tolerances are joined.  Gaps and
overlaps narrower than that vanish.  Where edges of two overlapping grids run
together, only that of the grid named first is kept.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import geometry as geo
from tessera.operators.prepare import corner_columns
from tessera.storage import ensure_checkpoint_dir

# Ship this module's code with the function to the Python workers, so they do
# not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOLERANCE = 1e-5
# Cosine of the angle up to which edges run together.
PARALLEL = 0.9999
# Ends of segments this many tolerances apart are joined.
REACH = 4
# Stands between a grid's code and what names its shape.
SHAPE = "\u0001"
CORNERS = [f"{axis}{i}" for i in range(4) for axis in "xy"]


def _cross(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a[..., 0] * b[..., 1] - a[..., 1] * b[..., 0]


def covered_parts(a: np.ndarray, b: np.ndarray, first: bool, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Where the edges of quadrilaterals ``a`` run inside those of ``b``: shares of the edge from and to, by edge and half of b.

    Both are (n, 4, 2) arrays of counter-clockwise corners.  ``first``: ``a`` keeps its edge where one of ``b`` runs along.
    """
    # Cut b along the diagonal that lies inside it, after turning it so that this leaves corner 0.
    axis = b[:, 2] - b[:, 0]
    turn = _cross(axis, b[:, 1] - b[:, 0]) * _cross(axis, b[:, 3] - b[:, 0]) >= 0
    b = np.where(turn[:, None, None], np.roll(b, -1, axis=1), b)
    halves = np.stack([b[:, [0, 1, 2]], b[:, [0, 2, 3]]], axis=1)[:, None]
    outer = np.array([[True, True, False], [False, True, True]])
    side = np.roll(halves, -1, axis=3) - halves
    along = (np.roll(a, -1, axis=1) - a)[:, :, None, None]
    norm = np.maximum(np.linalg.norm(side, axis=-1), 1e-300)
    # The tolerance is for edges that run together; where edges cross, the crossing itself counts.
    cosine = (side * along).sum(axis=-1) / (norm * np.maximum(np.linalg.norm(along, axis=-1), 1e-300))
    margin = np.where((cosine > PARALLEL) & outer & first, tolerance, np.where(abs(cosine) > PARALLEL, -tolerance, 0.0))
    start = _cross(side, a[:, :, None, None] - halves) / norm - margin
    end = start + _cross(side, along) / norm
    with np.errstate(divide="ignore", invalid="ignore"):
        crossing = start / (start - end)
    low = np.where(start < 0, np.where(end < 0, 2.0, crossing), 0.0).max(axis=-1)
    high = np.where((end < 0) & (start >= 0), crossing, 1.0).min(axis=-1)
    return low, high


def _cover(tolerance: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            def corners(side: str) -> np.ndarray:
                return np.stack([batch.column(f"{side}_{c}").to_numpy() for c in CORNERS], axis=1).reshape(-1, 4, 2)
            a, b = corners("a"), corners("b")
            for name, one, other in (("a_grid_code", a, b), ("b_grid_code", b, a)):
                low, high = covered_parts(one, other, name == "a_grid_code", tolerance)
                row, edge, half = np.nonzero(high > low)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(name).take(pa.array(row)), pa.array(edge), pa.array(low[row, edge, half]),
                     pa.array(high[row, edge, half])], ["grid_code", "edge", "low", "high"])
    return run


def counter_clockwise(polys: DataFrame) -> DataFrame:
    """Each different grid once, corners counter-clockwise, with a ``grid_code`` that names its shape too."""
    area = geo.signed_area(corner_columns())
    turned = {c: F.when(area < 0, F.col(f"{c[0]}{(4 - int(c[1])) % 4}")).otherwise(F.col(c)) for c in CORNERS}
    name = F.concat_ws(SHAPE, "grid_code", F.hex(F.xxhash64("district_code", *CORNERS)))
    return polys.where(area != 0).withColumns({**turned, "grid_code": name}).distinct()


def boundary(polys: DataFrame, pairs: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Segments of the union's boundary: ``grid_code``, ``district_code``, ``segment`` and ``x1, y1, x2, y2``.

    ``polys`` comes from :func:`counter_clockwise`, ``pairs`` names the grids that meet (``a_``, ``b_`` columns).
    """
    parts = pairs.select("a_grid_code", "b_grid_code", *[f"{s}_{c}" for s in "ab" for c in CORNERS]).mapInArrow(
        _cover(tolerance), "grid_code string, edge long, low double, high double")
    covered = parts.groupBy("grid_code", "edge").agg(F.array_sort(F.collect_list(F.struct("low", "high"))).alias("covered"))
    edges = polys.select("grid_code", "district_code", F.inline(F.array(*[F.struct(
        F.lit(i).cast("long").alias("edge"), F.col(f"x{i}").alias("ax"), F.col(f"y{i}").alias("ay"),
        F.col(f"x{(i + 1) % 4}").alias("bx"), F.col(f"y{(i + 1) % 4}").alias("by")) for i in range(4)])))
    # Walk along the covered parts and note what lies between them.
    gap = F.struct(F.lit(0.0).alias("low"), F.lit(0.0).alias("high"))
    walked = F.aggregate(
        F.concat(F.coalesce("covered", F.array().cast("array<struct<low:double,high:double>>")),
                 F.array(F.struct(F.lit(1.0).alias("low"), F.lit(1.0).alias("high")))),
        F.struct(F.lit(0.0).alias("end"), F.filter(F.array(gap), lambda _: F.lit(False)).alias("gaps")),
        lambda seen, part: F.struct(
            F.greatest(seen["end"], part["high"]).alias("end"),
            F.when(part["low"] > seen["end"], F.concat(seen["gaps"], F.array(
                F.struct(seen["end"].alias("low"), part["low"].alias("high"))))).otherwise(seen["gaps"]).alias("gaps")),
        lambda seen: seen["gaps"])
    left = edges.join(covered, ["grid_code", "edge"], "left").select(
        "grid_code", "district_code", "edge", "ax", "ay", "bx", "by", F.posexplode(walked).alias("piece", "part"))

    def at(axis: str, share: str) -> Column:
        return F.col(f"a{axis}") + (F.col(f"b{axis}") - F.col(f"a{axis}")) * F.col(f"part.{share}")

    segments = left.select(
        "grid_code", "district_code", F.concat_ws(SHAPE, "grid_code", "edge", "piece").alias("segment"),
        at("x", "low").alias("x1"), at("y", "low").alias("y1"), at("x", "high").alias("x2"), at("y", "high").alias("y2"))
    return segments.where(F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")) > 2 * tolerance)


def with_rings(segments: DataFrame, by: str | None = None, tolerance: float = TOLERANCE) -> DataFrame:
    """Add to every segment the name of its ``ring`` and, from the one that follows, ``next``, ``next_x`` and ``next_y``.

    Rings stay within the groups of the column ``by``.
    """
    ensure_checkpoint_dir(segments.sparkSession)
    segments = segments.checkpoint()
    reach = REACH * tolerance
    group = F.col(by) if by else F.lit(0)
    starts = segments.select(
        group.alias("g"), F.floor(F.col("x1") / reach).alias("cx"), F.floor(F.col("y1") / reach).alias("cy"),
        F.col("segment").alias("next"), F.col("x1").alias("sx"), F.col("y1").alias("sy"),
        (F.col("x2") - F.col("x1")).alias("nx"), (F.col("y2") - F.col("y1")).alias("ny"))
    around = F.inline(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)]))
    ends = segments.select("segment", "x1", "y1", "x2", "y2", group.alias("g"), around).select(
        "*", (F.floor(F.col("x2") / reach) + F.col("i")).alias("cx"), (F.floor(F.col("y2") / reach) + F.col("j")).alias("cy"))
    dx, dy = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    # The sharpest turn to the right keeps holes apart that touch in a corner.
    turn = F.atan2(dx * F.col("ny") - dy * F.col("nx"), dx * F.col("nx") + dy * F.col("ny"))
    near = F.hypot(F.col("sx") - F.col("x2"), F.col("sy") - F.col("y2")) <= reach
    follows = (ends.join(starts, [ends["g"].eqNullSafe(starts["g"]), ends["cx"] == starts["cx"], ends["cy"] == starts["cy"]])
               .where(near & (F.col("segment") != F.col("next"))).groupBy("segment")
               .agg(F.min(F.struct(turn.alias("turn"), "next", "sx", "sy")).alias("to")))
    links = segments.join(follows, "segment", "left").select(
        "segment", F.coalesce("to.next", "segment").alias("next"), F.coalesce("to.sx", "x2").alias("next_x"),
        F.coalesce("to.sy", "y2").alias("next_y")).checkpoint()
    # ``low`` is the smallest name among the next 1, 2, 4, ... segments; once no step lowers one, it names the ring.
    jump = links.select("segment", F.col("next").alias("ahead"), F.least("segment", "next").alias("low"))
    while True:
        further = jump.select(F.col("segment").alias("ahead"), F.col("ahead").alias("beyond"), F.col("low").alias("lower"))
        step = jump.join(further, "ahead").select(
            "segment", F.col("beyond").alias("ahead"), F.least("low", "lower").alias("low"), (F.col("lower") < F.col("low")).alias("moved"))
        jump = step.checkpoint()
        if jump.where("moved").isEmpty():
            break
    return segments.join(links, "segment").join(jump.select("segment", F.col("low").alias("ring")), "segment")


def ring_area() -> Column:
    """Signed area of a ring as a sum over its segments: negative for holes."""
    return F.sum(F.col("x1") * F.col("next_y") - F.col("next_x") * F.col("y1")) / 2
