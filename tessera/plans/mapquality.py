"""Map-quality jobs over the typed grid map: overlaps, shared edges, district outlines and holes.

All of them start from candidate pairs of grids whose (padded) bounding boxes
meet.  Pairs are found with the same cell cover as the matching jobs: two
grids are paired in a cell both cover, and each pair is kept only in the one
cell that holds the lower-left corner of their boxes' intersection, so no pair
repeats and no ``distinct`` is needed.  The cell size is the one the index
chooses, which keeps the grids per cell, and so the pairs per cell, bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import geohash as gh
from tessera.operators import clip, prepare, rings, union
from tessera.operators import index as idx
from tessera.sources import tables
from tessera.storage import ensure_checkpoint_dir

MIN_OVERLAP_AREA = 1e-7
EDGE_TOLERANCE = 1e-5

_FIELDS = ["grid_code", "district_code", "x0", "y0", "x1", "y1", "x2", "y2", "x3", "y3",
           "minx", "maxx", "miny", "maxy"]


def typed_polygons(spark: SparkSession, base: str) -> DataFrame:
    return idx.with_bbox(prepare.polygons_from_typed(tables.grid_shapes(spark, base))).where(F.col("corners_valid"))


def grid_pairs(polys: DataFrame, pad: float = 0.0) -> DataFrame:
    """Pairs of valid grids (``a_*``, ``b_*`` columns, a < b) whose boxes, grown by ``pad``, meet.

    Grids too large for the usual cells meet all others in the coarser cells they are indexed under.
    """
    probe = idx.build_index(polys)
    probe.cells.unpersist()
    sizes = [probe.bits, *sorted((c.bits for c in probe.coarser), reverse=True)]

    def ranges(bits: int) -> dict[str, F.Column]:
        return {"_ix0": gh.lon_index(F.col("minx") - pad, bits), "_ix1": gh.lon_index(F.col("maxx") + pad, bits),
                "_iy0": gh.lat_index(F.col("miny") - pad, bits), "_iy1": gh.lat_index(F.col("maxy") + pad, bits)}

    def touched(bits: int) -> F.Column:
        r = ranges(bits)
        return (r["_ix1"] - r["_ix0"] + 1) * (r["_iy1"] - r["_iy0"] + 1)

    own = F.lit(probe.bits) if len(sizes) == 1 else F.coalesce(*[F.when(touched(bits) <= most, F.lit(bits)) for bits, most in zip(
        sizes, [2 * idx.MAX_ENTRIES_PER_GRID] + [2 * idx.COARSE_ENTRIES] * len(sizes), strict=False)], F.lit(sizes[-1]))
    grids = polys.select(F.struct(*_FIELDS).alias("g"), *_FIELDS[-4:], own.alias("own"))
    found = None
    for bits in sizes:
        flat = (grids.where(F.col("own") >= bits).withColumns(ranges(bits))
                .withColumn("_ix", F.explode(F.sequence("_ix0", "_ix1"))).withColumn("_iy", F.explode(F.sequence("_iy0", "_iy1")))
                .select("g", "own", gh.interleave(F.col("_ix"), F.col("_iy"), bits).alias("_cell")))
        one = flat.where(F.col("own") == bits).select(F.col("g").alias("p"), "_cell")
        other = flat.select(F.col("g").alias("q"), F.col("own").alias("_own"), "_cell")
        in_order = F.col("p.grid_code") < F.col("q.grid_code")
        once = in_order | ((F.col("_own") > bits) & (F.col("p.grid_code") > F.col("q.grid_code")))
        joined = one.join(other, "_cell").where(once).select(
            "_cell", F.when(in_order, F.col("p")).otherwise(F.col("q")).alias("a"),
            F.when(in_order, F.col("q")).otherwise(F.col("p")).alias("b"))
        joined = joined.select("_cell", *[F.col(f"{s}.{c}").alias(f"{s}_{c}") for s in "ab" for c in _FIELDS])
        lo_x = F.greatest("a_minx", "b_minx") - pad
        lo_y = F.greatest("a_miny", "b_miny") - pad
        meet = (lo_x <= F.least("a_maxx", "b_maxx") + pad) & (lo_y <= F.least("a_maxy", "b_maxy") + pad)
        staged = joined.where(meet).withColumns({"_rx": lo_x, "_ry": lo_y})
        keyed = gh.with_cell_key(staged, "_rx", "_ry", bits, "_ref")
        pairs = keyed.where(F.col("_ref") == F.col("_cell")).drop("_cell", "_rx", "_ry", "_ref")
        found = pairs if found is None else found.union(pairs)
    return found


def _corners(prefix: str):
    return [(F.col(f"{prefix}x{i}"), F.col(f"{prefix}y{i}")) for i in range(4)]


def overlapping_grids(spark: SparkSession, base: str, min_area: float = MIN_OVERLAP_AREA) -> DataFrame:
    """Pairs of grids whose interiors share at least ``min_area`` square degrees, with the shared area.

    The boxes' overlap bounds the shapes' overlap, so pairs whose boxes share
    less than ``min_area`` are dropped before the exact area is computed.
    """
    pairs = grid_pairs(typed_polygons(spark, base))
    box_area = ((F.least("a_maxx", "b_maxx") - F.greatest("a_minx", "b_minx"))
                * (F.least("a_maxy", "b_maxy") - F.greatest("a_miny", "b_miny")))
    cands = pairs.where(box_area >= min_area)
    area_udf = F.pandas_udf(clip.overlap_area_series, T.DoubleType())
    coords = [F.col(f"{p}{c}{i}") for p in ("a_", "b_") for i in range(4) for c in ("x", "y")]
    scored = cands.select(F.col("a_grid_code").alias("grid_a"), F.col("b_grid_code").alias("grid_b"),
                          area_udf(*coords).alias("overlap_area"))
    return scored.where(F.col("overlap_area") >= min_area)


def _edge_gap(a0, a1, b0, b1) -> F.Column:
    """Largest axis distance between matched endpoints of two edges, in either direction."""
    def d(p, q):
        return F.greatest(F.abs(p[0] - q[0]), F.abs(p[1] - q[1]))
    return F.least(F.greatest(d(a0, b1), d(a1, b0)), F.greatest(d(a0, b0), d(a1, b1)))


def shared_edges(pairs: DataFrame, tol: float = EDGE_TOLERANCE) -> DataFrame:
    """For grid pairs, the first edge of each that the other shares within ``tol`` (null when none)."""
    ca, cb = _corners("a_"), _corners("b_")
    options = []
    for i in range(4):
        for j in range(4):
            gap = _edge_gap(ca[i], ca[(i + 1) % 4], cb[j], cb[(j + 1) % 4])
            options.append(F.when(gap <= tol, F.struct(gap.alias("gap"), F.lit(i).alias("edge_a"),
                                                       F.lit(j).alias("edge_b"))))
    return pairs.withColumn("_shared", F.coalesce(*options))


def grid_adjacency(spark: SparkSession, base: str, tol: float = EDGE_TOLERANCE) -> DataFrame:
    """Pairs of neighbouring grids that share an edge, with the edges (0-3 from the first corner) and gap."""
    pairs = shared_edges(grid_pairs(typed_polygons(spark, base), pad=tol), tol)
    found = pairs.where(F.col("_shared").isNotNull())
    return found.select(F.col("a_grid_code").alias("grid_a"), F.col("b_grid_code").alias("grid_b"),
                        F.col("_shared.edge_a").alias("edge_a"), F.col("_shared.edge_b").alias("edge_b"),
                        F.col("_shared.gap").alias("gap"))


def union_boundary(polys: DataFrame, by: str | None = None, tol: float = EDGE_TOLERANCE) -> DataFrame:
    """The boundary of the union of all grids, or of those alike in ``by``, as segments that name their ring."""
    ensure_checkpoint_dir(polys.sparkSession)
    grids = union.counter_clockwise(polys).checkpoint()  # read several times below
    pairs = grid_pairs(grids, pad=tol)
    if by:
        pairs = pairs.where(F.col(f"a_{by}").eqNullSafe(F.col(f"b_{by}")))
    return union.with_rings(union.boundary(grids, pairs, tol), by, tol)


OUTLINE_SCHEMA = "district_code int, n_rings int, outline string"


def district_outline(spark: SparkSession, base: str, tol: float = EDGE_TOLERANCE) -> DataFrame:
    """One outline per district, the boundary of the union of its grids.

    Overlapping and repeated grids count once in ``area``.  Each ring is put in
    order in a task of its own; counter-clockwise rings are outer boundaries,
    clockwise ones enclose holes, and all are listed in one MULTIPOLYGON text.
    """
    polys = typed_polygons(spark, base)
    segments = union_boundary(polys, "district_code", tol)
    ring = segments.groupBy("district_code", "ring").agg(
        union.ring_area().alias("area"), F.sum(F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1"))).alias("length"))
    ordered = segments.groupBy("district_code", "ring").applyInPandas(
        rings.ordered_ring, "district_code int, x array<double>, y array<double>")
    outlines = ordered.groupBy("district_code").applyInPandas(rings.outline, OUTLINE_SCHEMA)
    stats = ring.groupBy("district_code").agg(F.sum("area").alias("area"), F.sum("length").alias("perimeter"))
    counts = polys.groupBy("district_code").agg(F.count("*").alias("n_grids"))
    return counts.join(stats, "district_code", "left").join(outlines, "district_code", "left").select(
        "district_code", "n_grids", "area", "n_rings", "perimeter", "outline")


def map_holes(spark: SparkSession, base: str, tol: float = EDGE_TOLERANCE) -> DataFrame:
    """Gaps in the map, one row for each: places of any size that no grid covers but grids enclose.

    A gap is a clockwise ring of the boundary of all grids.  Each comes with its
    area, the middle of its corners, that point's 6-character cell and the grids
    around it.  Gaps no wider than about ``tol`` are left out: neighbouring
    grids' corners differ that much.
    """
    segments = union_boundary(typed_polygons(spark, base), None, tol)
    length = F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1"))
    gaps = segments.groupBy("ring").agg(
        F.count("*").alias("n_edges"), union.ring_area().alias("signed"), F.sum(length).alias("length"),
        F.sort_array(F.collect_set(F.substring_index("grid_code", union.SHAPE, 1))).alias("grid_codes"),
        F.avg("x1").alias("lon"), F.avg("y1").alias("lat")).where(F.col("signed") < -tol * F.col("length"))
    return gh.with_geohash(gaps, "lon", "lat", 30, "geohash").select(
        "geohash", "n_edges", "grid_codes", (-F.col("signed")).alias("area"), "lon", "lat")
