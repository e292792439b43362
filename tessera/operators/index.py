"""Cell-keyed grid index: the blocking key that turns containment into an equi-join.

Spark plans a bare containment predicate as a nested-loop join.  Instead every
grid is filed under geohash cells, and a point only tests the grids filed under
its own cell:

* ``cover`` (default): a grid is filed under every cell its bounding box
  touches, so every point strictly inside it finds it -- the result does not
  depend on the cell size.  Grids that would fill too many cells go to coarser
  ones, in an index of their own for each cell size in use; a grid as large as
  the world takes four entries;
* ``center``: a grid is filed only under the cell of its centre, the lossy
  rule of the original lookup, kept for comparison.

The index holds one row per cell with the cell's grids as a sorted array of
compact structs, so a point row meets exactly one index row and the "first"
(smallest ``grid_code``) containing grid is the first match in the array; no
per-point regrouping or shuffle is needed.

Building the index runs one small aggregate over the grid table to measure it.
The measured size decides whether the index is broadcast (no shuffle of the
point table at all) or joined by a shuffle on the cell key, where adaptive
execution splits hot cells.  When a cell would list more grids than
``max_cell_grids``, the cover is rebuilt with finer cells, as long as finer
cells still split the crowd and the cover stays within
``MAX_ENTRIES_PER_GRID`` entries per grid on average; grids that overlap at one
spot cannot be separated by any cell size, so refinement stops there.  It also
stops before finer cells would push further grids to the coarser indexes.
``center`` mode keeps its fixed precision because the precision is part of
its meaning.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import geohash as gh
from tessera.operators.prepare import corner_columns

DEFAULT_BITS = 30
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024
DEFAULT_MAX_CELL_GRIDS = 256
# Refinement stops before the cover would hold more entries than this per grid on average.
MAX_ENTRIES_PER_GRID = 64
# A grid that touches more cells than MAX_ENTRIES_PER_GRID is filed under the first coarser cells
# (COARSER_BITS fewer bits each time, down to COARSEST_BITS) of which it touches COARSE_ENTRIES at most.
COARSER_BITS = 6
COARSEST_BITS = 2
COARSE_ENTRIES = 16
# Such grids are first counted under this many negative keys, which no point has.
PARKING = 4096
# Estimated in-memory bytes of one grid entry (code, district, fourteen doubles)
# and of one cell row of the index.
_ENTRY_BYTES = 172
_CELL_BYTES = 48

# A grid entry: code, district, ring corners, centre and bounding box.  The box
# lets a point reject most candidates with four comparisons.
ENTRY_FIELDS = ["grid_code", "district_code", "x0", "y0", "x1", "y1", "x2", "y2", "x3", "y3", "cx", "cy",
                "minx", "maxx", "miny", "maxy"]


@dataclass(frozen=True)
class GridIndex:
    cells: DataFrame
    bits: int
    candidates: str
    broadcast: bool
    n_cells: int
    n_entries: int
    max_cell_grids: int
    coarser: tuple["GridIndex", ...] = ()

    def table(self) -> DataFrame:
        return F.broadcast(self.cells) if self.broadcast else self.cells

    def materialize(self, path: str) -> "GridIndex":
        """Write the index to ``path`` once and use the written table from then on.

        Long-running and streaming jobs join the index many times; reading it
        back avoids rebuilding it from the grid table for every micro-batch and
        cuts its lineage.
        """
        own = f"{path.rstrip('/')}/bits={self.bits}"
        self.cells.write.mode("errorifexists").parquet(own)
        return replace(self, cells=self.cells.sparkSession.read.parquet(own),
                       coarser=tuple(index.materialize(path) for index in self.coarser))


def _setting(spark, key: str, default: int) -> int:
    value = spark.conf.get(key, None)
    return int(value) if value not in (None, "") else default


def with_bbox(polys: DataFrame) -> DataFrame:
    """Add the bounding box ``minx, maxx, miny, maxy`` of each polygon (null when a corner is invalid)."""
    corners = corner_columns()
    xs = [x for x, _ in corners]
    ys = [y for _, y in corners]
    ok = F.col("corners_valid")
    return polys.withColumns({"minx": F.when(ok, F.least(*xs)), "maxx": F.when(ok, F.greatest(*xs)),
                              "miny": F.when(ok, F.least(*ys)), "maxy": F.when(ok, F.greatest(*ys))})


def _cell_ranges(bits: int) -> dict[str, Column]:
    """First and last cell of the bounding box along each axis."""
    return {"_ix0": gh.lon_index(F.col("minx"), bits), "_ix1": gh.lon_index(F.col("maxx"), bits),
            "_iy0": gh.lat_index(F.col("miny"), bits), "_iy1": gh.lat_index(F.col("maxy"), bits)}


def _touched(ranges: dict[str, Column]) -> Column:
    return (ranges["_ix1"] - ranges["_ix0"] + 1) * (ranges["_iy1"] - ranges["_iy0"] + 1)


def cover_cells(polys: DataFrame, bits: int, extra: tuple[str, ...] = (), most: int | None = None) -> DataFrame:
    """One row per grid with valid corners and cell its bounding box touches: entry fields + ``_cell``.

    A grid that touches more than ``most`` cells gets a single row with a negative ``_cell`` instead.
    """
    fields = ENTRY_FIELDS + list(extra)
    ranged = with_bbox(polys).select(*fields, *[c.alias(name) for name, c in _cell_ranges(bits).items()])
    # Grids with an invalid corner have null bounds; sequence() of null is null and explodes to no rows.
    columns, rows = F.sequence("_ix0", "_ix1"), F.sequence("_iy0", "_iy1")
    cell = gh.interleave(F.col("_ix"), F.col("_iy"), bits)
    if most is not None:
        large = _touched({name: F.col(name) for name in ("_ix0", "_ix1", "_iy0", "_iy1")}) > most
        parked = -1 - F.pmod(F.xxhash64("grid_code"), F.lit(PARKING))
        columns = F.when(large, F.array(parked)).otherwise(columns)
        rows = F.when(large, F.array(F.lit(0).cast("long"))).otherwise(rows)
        cell = F.when(F.col("_ix") < 0, F.col("_ix")).otherwise(cell)
    ex = ranged.withColumn("_ix", F.explode(columns)).withColumn("_iy", F.explode(rows))
    return ex.select(*fields, cell.alias("_cell"))


def center_cells(polys: DataFrame, bits: int, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per grid with valid corners and a valid centre, filed under the centre's cell."""
    fields = ENTRY_FIELDS + list(extra)
    valid = with_bbox(polys).where(F.col("corners_valid") & F.col("cx").isNotNull())
    keyed = gh.with_cell_key(valid.select(*fields), "cx", "cy", bits)
    return keyed.select(*fields, "_cell")


def _group(flat: DataFrame, extra: tuple[str, ...]) -> DataFrame:
    entry = F.struct(*ENTRY_FIELDS, *extra)
    return flat.groupBy("_cell").agg(F.sort_array(F.collect_list(entry)).alias("_grids"))


def _measure(cells: DataFrame) -> tuple[int, int, int, int]:
    """Number of cells, entries, grids in the fullest cell, and grids too large for these cells."""
    size, own = F.size("_grids"), F.col("_cell") >= 0
    row = cells.agg(F.count_if(own), *[F.coalesce(f(F.when(kind, size)), F.lit(0))
                                       for f, kind in ((F.sum, own), (F.max, own), (F.sum, ~own))]).first()
    return tuple(int(v) for v in row)


def _coarser(large: DataFrame, bits: int, broadcast_bytes: int, extra: tuple[str, ...]) -> tuple[GridIndex, ...]:
    """An index for each coarser cell size that ``large``, the grids too large for ``bits``, need."""
    sizes = [*range(bits - COARSER_BITS, COARSEST_BITS, -COARSER_BITS), COARSEST_BITS]
    fitting = F.coalesce(*[F.when(_touched(_cell_ranges(b)) <= COARSE_ENTRIES, F.lit(b)) for b in sizes])
    large = large.withColumn("_bits", fitting)
    out = []
    for size in sorted(row[0] for row in large.select("_bits").distinct().collect()):
        cells = _group(cover_cells(large.where(F.col("_bits") == size), size, extra), extra).persist(StorageLevel.MEMORY_AND_DISK)
        n_cells, n_entries, widest, _ = _measure(cells)
        small = n_entries * _ENTRY_BYTES + n_cells * _CELL_BYTES <= broadcast_bytes
        out.append(GridIndex(cells, size, "cover", small, n_cells, n_entries, widest))
    return tuple(out)


def build_index(polys: DataFrame, bits: int = DEFAULT_BITS, candidates: str = "cover",
                max_cell_grids: int | None = None, broadcast_bytes: int | None = None,
                extra: tuple[str, ...] = ()) -> GridIndex:
    """Build the cell index of a polygon table (see :mod:`tessera.operators.prepare`).

    ``extra`` names further polygon-table columns to carry in each grid entry.
    """
    gh.check_bits(bits)
    if candidates not in ("cover", "center"):
        raise ValueError(f"candidates must be 'cover' or 'center', not {candidates!r}")
    spark = polys.sparkSession
    if max_cell_grids is None:
        max_cell_grids = _setting(spark, "tessera.index.maxCellGrids", DEFAULT_MAX_CELL_GRIDS)
    if broadcast_bytes is None:
        broadcast_bytes = _setting(spark, "tessera.index.broadcastBytes", DEFAULT_BROADCAST_BYTES)
    n_grids = None
    best = None
    tried = {}
    while True:
        flat = (cover_cells(polys, bits, extra, MAX_ENTRIES_PER_GRID) if candidates == "cover"
                else center_cells(polys, bits, extra))
        # The grouped index is kept (memory, spilling to disk) so measuring it
        # and joining it run the grid side once; lost blocks are recomputed.
        cells = _group(flat, extra).persist(StorageLevel.MEMORY_AND_DISK)
        n_cells, n_entries, widest, n_large = _measure(cells)
        tried[bits] = (cells, n_cells, n_entries, widest, n_large)
        if best is None or (widest < tried[best][3] and n_large == tried[best][4]):
            best = bits
        if candidates == "center" or widest <= max_cell_grids or bits + 2 > gh.MAX_BITS or n_large > tried[best][4]:
            break
        if n_grids is None:
            n_grids = max(polys.where(F.col("corners_valid")).count(), 1)
        if n_entries * 4 > MAX_ENTRIES_PER_GRID * n_grids:
            # Two more bits can quadruple the entries of large grids; keep the cover small.
            break
        bits += 2
    # Finer cells may not split a crowd of overlapping grids: keep the best precision seen.
    bits = best
    cells, n_cells, n_entries, widest, n_large = tried.pop(bits)
    for other, *_ in tried.values():
        other.unpersist()
    coarser = ()
    if n_large:
        # Taken from the kept index: filters on boxes must not be pushed into the parsing of corner texts,
        # which would repeat it for every use of a corner.
        large = cells.where(F.col("_cell") < 0).select(F.inline("_grids")).withColumn("corners_valid", F.lit(True))
        cells = cells.where(F.col("_cell") >= 0)
        coarser = _coarser(large, bits, broadcast_bytes, extra)
    est = n_entries * _ENTRY_BYTES + n_cells * _CELL_BYTES
    return GridIndex(cells, bits, candidates, est <= broadcast_bytes, n_cells, n_entries, widest, coarser)
