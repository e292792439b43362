"""Nearest-neighbour district filling for current stores that record no district.

Exact k-nearest-neighbour search.  Square cells that hold more than ``CROWD``
training stores are split into 16 parts, and these again, until none is
crowded.  Every query is compared with the stores of one cell, its own or, where
that holds fewer than ``k``, the one nearest to it that has enough.  That gives
a distance within which ``k`` stores lie for sure.  Only queries for which it
reaches beyond their cell go on to the other cells within reach, so that a query
travels once or a few times however remote or crowded its place is.

Many stores can share one spot.  Training stores at the same location are at
the same distance from any query, and ties go to the smaller id, so only the
``k`` smallest ids per location can ever be chosen: the rest are dropped before
the search (a per-location top-k that Spark limits on the map side).  Queries at
the same location get the same answer, so the search runs once per distinct
query location and the answer is joined back to the stores.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import prepare, versions
from tessera.plans import sqlparts as sp
from tessera.plans.common import write_table
from tessera.sources import tables
from tessera.storage import ensure_checkpoint_dir

NEIGHBOURS = 5
# A cell with more than CROWD training stores is split into 2 ** SPLIT_BITS parts along each axis, LEVELS times at most.
CROWD = 2000
SPLIT_BITS = 2
LEVELS = 12
AXIS_BITS = SPLIT_BITS * LEVELS
# Distances held in memory at a time.
BLOCK = 1 << 20


def first_per_location(train: DataFrame, k: int, by: str | None = None) -> DataFrame:
    """The ``k`` training rows with the smallest ``t_id`` at each location ``(tx, ty)``, or at each for every value of ``by``."""
    order = Window.partitionBy(*([by] if by else []), "tx", "ty").orderBy("t_id")
    return train.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= k).drop("_r")


def _cell(level: int) -> Column:
    """The number of the cell of ``level`` that holds the place ``fx, fy``; numbers of different levels differ."""
    shift = SPLIT_BITS * (LEVELS - level)
    x, y = F.shiftright("fx", shift), F.shiftright("fy", shift)
    return F.lit(level << (2 * AXIS_BITS)).bitwiseOR(F.shiftleft(x, AXIS_BITS)).bitwiseOR(y)


def _crowded_cells(train: DataFrame) -> list[DataFrame]:
    """For each level with crowded cells, from the whole area down: their ``own`` and ``cell``."""
    levels = []
    inside = train.select("own", "fx", "fy")
    for level in range(LEVELS):
        cells = inside.groupBy("own", _cell(level).alias("cell")).agg(F.count("*").alias("n"))
        crowded = cells.where(F.col("n") > CROWD).select("own", "cell").checkpoint()
        if crowded.isEmpty():
            break
        levels.append(crowded)
        inside = inside.withColumn("cell", _cell(level)).join(F.broadcast(crowded), ["own", "cell"], "left_semi").drop("cell")
    return levels


def _with_cell(places: DataFrame, crowded: list[DataFrame]) -> DataFrame:
    """``places`` with the ``cell`` each lies in: the largest one that is not crowded."""
    placed = places.withColumn("cell", _cell(0))
    for level, cells in enumerate(crowded):
        split = F.broadcast(cells.withColumn("split", F.lit(True)))
        placed = placed.join(split, ["own", "cell"], "left").withColumn(
            "cell", F.when(F.col("split"), _cell(level + 1)).otherwise(F.col("cell"))).drop("split")
    return placed


def _nearest(k: int, x0: float, y0: float, finest: float, visit: bool) -> Callable:
    """A function that compares the queries of a cell with its training stores.

    It gives every store that is no farther than the ``k``-th nearest.  The first row of a query also tells
    where the query is and how far it must still look, if that is beyond the cell; a ``visit`` leaves this out.
    """
    def search(key: tuple, queries: pa.Table, train: pa.Table) -> pa.Table:
        own, cell = (part.as_py() for part in key)
        train = train.sort_by("t_id")
        qx, qy, tx, ty = (t[c].to_numpy() for t, c in ((queries, "qx"), (queries, "qy"), (train, "tx"), (train, "ty")))
        size = finest * (1 << (AXIS_BITS - SPLIT_BITS * (cell >> (2 * AXIS_BITS))))
        left = x0 + size * ((cell >> AXIS_BITS) & ((1 << AXIS_BITS) - 1))
        low = y0 + size * (cell & ((1 << AXIS_BITS) - 1))
        # The finest cell's size covers what rounding does to cells and distances.
        margin = np.minimum.reduce([qx - left, left + size - qx, qy - low, low + size - qy]) - finest
        parts = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        reach = np.full(len(qx), np.inf)
        step = max(1, BLOCK // max(len(tx), 1))
        for start in range(0, len(qx) if len(tx) else 0, step):
            dx, dy = qx[start:start + step, None] - tx, qy[start:start + step, None] - ty
            distance = np.sqrt(dx * dx + dy * dy)
            if len(tx) >= k:
                reach[start:start + step] = np.partition(distance, k - 1, axis=1)[:, k - 1]
            query, store = np.nonzero(distance <= reach[start:start + step, None])
            parts.append((query + start, store, distance[query, store]))
        query, store, distance = (np.concatenate(column) for column in zip(*parts, strict=True))
        found = [queries["poi_id"].take(query), train["t_id"].take(store), train["label"].take(store), pa.array(distance)]
        names = ["poi_id", "t_id", "label", "distance"]
        if visit:
            return pa.table(found, names)
        closed = reach[query] < margin[query]
        closed[1:] |= query[1:] == query[:-1]
        rest = [pa.array(column, mask=closed) for column in (
            np.full(len(query), cell), qx[query], qy[query], reach[query])]
        return pa.table([*found, pa.array([own] * len(query), queries["own"].type), *rest],
                        [*names, "own", "home", "qx", "qy", "reach"])
    return search


def candidates(queries: DataFrame, train: DataFrame, k: int = NEIGHBOURS, by: str | None = None) -> DataFrame:
    """Training rows that may be among the ``k`` nearest of each query, all of those included:
    ``poi_id``, ``t_id``, ``label``, ``distance``; arguments as in :func:`nearest_labels`.

    With ``by``, a column of both tables, only rows with the query's own value of it count.
    """
    spark = queries.sparkSession
    ensure_checkpoint_dir(spark)
    bounds = train.agg(F.min("tx").alias("x0"), F.max("tx").alias("x1"),
                       F.min("ty").alias("y0"), F.max("ty").alias("y1")).first()
    qb = queries.agg(F.min("qx").alias("x0"), F.max("qx").alias("x1"),
                     F.min("qy").alias("y0"), F.max("qy").alias("y1")).first()
    if bounds["x0"] is None or qb["x0"] is None:
        return spark.createDataFrame([], "poi_id bigint, t_id bigint, label int, distance double")
    x0, y0 = min(bounds["x0"], qb["x0"]), min(bounds["y0"], qb["y0"])
    extent = max(max(bounds["x1"], qb["x1"]) - x0, max(bounds["y1"], qb["y1"]) - y0, 1e-6) * 1.0001
    finest = extent / (1 << AXIS_BITS)

    def placed(rows: DataFrame, x: str, y: str, *columns: str) -> DataFrame:
        own = F.col(by) if by else F.lit(0)
        return rows.select(own.alias("own"), *columns, x, y, F.floor((F.col(x) - x0) / finest).alias("fx"),
                           F.floor((F.col(y) - y0) / finest).alias("fy")).where("own is not null")

    stores = placed(first_per_location(train, k, by), "tx", "ty", "t_id", "label").checkpoint()
    crowded = _crowded_cells(stores)
    stores = _with_cell(stores, crowded).drop("fx", "fy")
    asked = _with_cell(placed(queries, "qx", "qy", "poi_id"), crowded)
    boxes = stores.groupBy("own", "cell").agg(
        F.min("tx").alias("left"), F.max("tx").alias("right"), F.min("ty").alias("low"), F.max("ty").alias("high"),
        F.count("*").alias("n")).checkpoint()

    def gap(low: str, high: str, place: str) -> Column:
        return F.greatest(F.col(low) - F.col(place), F.col(place) - F.col(high), F.lit(0.0))

    # Cells with fewer than k stores send their queries to the nearest one that has enough, if there is any.
    enough = boxes.where(F.col("n") >= k)
    poor = asked.groupBy("own", "cell").agg(F.avg("qx").alias("qx"), F.avg("qy").alias("qy")).join(
        F.broadcast(enough), ["own", "cell"], "left_anti")
    away = F.hypot(gap("left", "right", "qx"), gap("low", "high", "qy"))
    homes = poor.join(F.broadcast(enough.withColumnRenamed("cell", "home")), "own").groupBy("own", "cell").agg(
        F.min_by("home", F.struct(away, "home")).alias("home")).checkpoint()
    asked = asked.join(F.broadcast(homes), ["own", "cell"], "left").select(
        "own", "poi_id", "qx", "qy", F.coalesce("home", "cell").alias("cell"))

    result = "poi_id long, t_id long, label int, distance double"
    own_type = dict(stores.dtypes)["own"]
    by_cell = stores.groupBy("own", "cell")
    near = write_table(asked.groupBy("own", "cell").cogroup(by_cell).applyInArrow(
        _nearest(k, x0, y0, finest, visit=False),
        f"{result}, own {own_type}, home long, qx double, qy double, reach double"), spark, "neighbours")
    visits = near.where("reach is not null").join(F.broadcast(boxes), "own").where(
        (F.col("cell") != F.col("home")) & (away <= F.col("reach") + finest)).select("own", "cell", "poi_id", "qx", "qy")
    more = visits.groupBy("own", "cell").cogroup(by_cell).applyInArrow(_nearest(k, x0, y0, finest, visit=True), result)
    return near.select("poi_id", "t_id", "label", "distance").unionByName(more)


def nearest_labels(queries: DataFrame, train: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest training rows of each query: ``poi_id``, ``label``, ``distance``, ``rank``.

    ``queries`` has ``poi_id, qx, qy`` (unique ``poi_id``); ``train`` has
    ``t_id, label, tx, ty``.  Ties in distance go to the smaller ``t_id``.
    """
    order = Window.partitionBy("poi_id").orderBy("distance", "t_id")
    ranked = candidates(queries, train, k).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("poi_id", "label", "distance", "rank")


def district_from_neighbours(spark: SparkSession, base: str, k: int = NEIGHBOURS) -> DataFrame:
    """For current stores with a valid location and no district: the district most common among the
    ``k`` nearest stores that record one (ties to the smallest code), and its number of votes."""
    cur = versions.current_versions(tables.poi_info(spark, base), columns=["district_code", "location"])
    pts = prepare.points_from_text(cur.select("poi_id", "district_code", "location"), reason=None)
    pts = pts.where(F.col("_lon").isNotNull())
    train = pts.where(F.col("district_code").isNotNull()).select(
        F.col("poi_id").alias("t_id"), F.col("district_code").alias("label"),
        F.col("_lon").alias("tx"), F.col("_lat").alias("ty"))
    queries = pts.where(F.col("district_code").isNull()).select(
        "poi_id", F.col("_lon").alias("qx"), F.col("_lat").alias("qy"))
    # One search per distinct query location; the locations are numbered once
    # and checkpointed so the numbers stay fixed if a task is recomputed.
    ensure_checkpoint_dir(spark)
    spots = queries.select("qx", "qy").distinct().withColumn("poi_id", F.monotonically_increasing_id())
    spots = spots.checkpoint()
    near = nearest_labels(spots, train, k)
    votes = near.groupBy("poi_id", "label").agg(F.count("*").alias("votes"))
    best = votes.groupBy("poi_id").agg(F.max(F.struct(F.col("votes"), (-F.col("label")).alias("neg"))).alias("b"))
    picked = best.select(F.col("poi_id").alias("spot"), (-F.col("b.neg")).cast("int").alias("predicted"),
                         F.col("b.votes").cast("int").alias("votes"))
    answers = spots.join(picked, spots["poi_id"] == picked["spot"], "left").select(
        "qx", "qy", "predicted", F.coalesce("votes", F.lit(0)).cast("int").alias("votes"))
    return queries.join(answers, ["qx", "qy"], "left").select("poi_id", "predicted", "votes")


# ---------------------------------------------------------------- reference SQL

# Brute force over every (store, training store) pair.
DISTRICT_FROM_NEIGHBOURS_SQL = f"""
WITH {sp.current_cte(columns=["district_code", "location"])},
p AS (SELECT poi_id, district_code, {sp.lon('location')} AS px, {sp.lat('location')} AS py FROM cur),
q AS (SELECT * FROM p WHERE px IS NOT NULL AND district_code IS NULL),
t AS (SELECT * FROM p WHERE px IS NOT NULL AND district_code IS NOT NULL),
nn AS (
  SELECT q.poi_id, t.district_code AS d,
         row_number() OVER (PARTITION BY q.poi_id
           ORDER BY sqrt((q.px - t.px) * (q.px - t.px) + (q.py - t.py) * (q.py - t.py)), t.poi_id) AS rk
  FROM q, t
),
v AS (SELECT poi_id, d, count(*) AS n FROM nn WHERE rk <= {NEIGHBOURS} GROUP BY poi_id, d)
SELECT q.poi_id, CAST(arg_max(v.d, (v.n, -v.d)) AS INTEGER) AS predicted,
       CAST(coalesce(max(v.n), 0) AS INTEGER) AS votes
FROM q LEFT JOIN v USING (poi_id) GROUP BY q.poi_id
"""
