"""Where brands settle: each store's nearest rival of its own brand, and brands that keep close to each other.

Stores without a brand get one by the words of their names (:func:`missing_brands`).
"""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import match, prepare, versions
from tessera.plans import neighbours
from tessera.plans import sqlparts as sp
from tessera.plans.common import typed_grid_index
from tessera.sources import tables
from tessera.storage import ensure_checkpoint_dir

log = logging.getLogger(__name__)

STORE_COLUMNS = ["brand_id", "location", "status", "off_date"]
LEAST_SHARED = 3
# Chances held in memory at a time.
BLOCK = 1 << 20


def open_branded_stores(poi_info: DataFrame) -> DataFrame:
    """``poi_id``, ``brand_id``, ``_lon`` and ``_lat`` of stores open now that have a brand and a valid location."""
    current = versions.current_versions(poi_info, columns=STORE_COLUMNS)
    kept = current.where(versions.is_open() & F.col("brand_id").isNotNull())
    return prepare.points_from_text(kept, reason=None).where("_lon is not null").select("poi_id", "brand_id", "_lon", "_lat")


def nearest_same_brand_store(spark: SparkSession, base: str) -> DataFrame:
    """For each open store, the nearest other open store of its brand and the distance in degrees.

    However far that store is, it is found: the search is exact.  It runs once per brand and place, for the
    store with the smallest id there; the others at the place have that one at distance 0.  The two nearest are looked
    up, as a store is nearest to itself; ties go to the smaller id.  A brand's only store gives no row.
    """
    ensure_checkpoint_dir(spark)
    stores = open_branded_stores(tables.poi_info(spark, base)).checkpoint()
    place = ["brand_id", "_lon", "_lat"]
    firsts = stores.groupBy(*place).agg(F.min("poi_id").alias("nearest_id"), F.count("*").alias("n"))
    same_place = stores.join(firsts.where("n > 1"), place).where("poi_id > nearest_id").select(
        "poi_id", "brand_id", "nearest_id", F.lit(0.0).alias("distance"))
    queries = firsts.select(F.col("nearest_id").alias("poi_id"), "brand_id", F.col("_lon").alias("qx"), F.col("_lat").alias("qy"))
    others = stores.select(F.col("poi_id").alias("t_id"), "brand_id", F.col("brand_id").alias("label"),
                           F.col("_lon").alias("tx"), F.col("_lat").alias("ty"))
    near = neighbours.candidates(queries, others, k=2, by="brand_id").where("t_id <> poi_id")
    best = near.groupBy("poi_id").agg(F.min(F.struct("distance", "t_id")).alias("best"), F.first("label").alias("brand_id"))
    return best.select("poi_id", "brand_id", F.col("best.t_id").alias("nearest_id"),
                       F.col("best.distance").alias("distance")).unionByName(same_place)


def expected_grids(a: Column, b: Column, sizes: list[tuple[int, int]]) -> Column:
    """How many grids would hold both of two brands with the shares ``a`` and ``b`` of all stores, if density alone decided.

    ``sizes`` says how many grids there are for each number of stores.
    """
    stores, grids = np.array(sizes, dtype=float).reshape(-1, 2).T

    def chances(shares: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """A row of chances for each different share, and the row of every pair."""
        different, row = np.unique(shares.to_numpy(), return_inverse=True)
        return 1 - (1 - different[:, None]) ** stores, row

    @F.pandas_udf("double")
    def expected(a: pd.Series, b: pd.Series) -> pd.Series:
        step = max(1, BLOCK // max(len(stores), 1))
        parts = [np.empty(0)]
        for start in range(0, len(a), step):
            (first, i), (second, j) = chances(a[start:start + step]), chances(b[start:start + step])
            parts.append(np.einsum("ps,ps->p", (first * grids)[i], second[j]))
        return pd.Series(np.concatenate(parts))

    return expected(a, b)


def affinity(stores: DataFrame, least_shared: int = LEAST_SHARED) -> DataFrame:
    """Brands that share at least ``least_shared`` grids, with how many density alone would let them share.

    ``stores`` has one row per store with ``brand_id`` and ``grid_code``.  A grid
    with k of all M stores holds a brand of m stores with the chance
    1 - (1 - m / M) ** k.  That depends on k only, so grids of equal size are
    summed up once; their sizes are at most about the square root of 2 M.  The
    chances are worked out once per brand in a batch of pairs, not for each pair.
    """
    present = stores.groupBy("grid_code", "brand_id").agg(F.count("*").alias("n")).checkpoint()
    sizes = present.groupBy("grid_code").agg(F.sum("n").alias("k")).groupBy("k").agg(F.count("*").alias("grids"))
    brands = present.groupBy("brand_id").agg(F.sum("n").alias("m"))
    total = present.agg(F.sum("n").alias("M")).scalar()
    shares = brands.select("brand_id", (F.col("m") / total).alias("share"))
    sides = [present.select("grid_code", F.col("brand_id").alias(name)) for name in ("brand_a", "brand_b")]
    shared = (sides[0].join(sides[1], "grid_code").where("brand_a < brand_b").groupBy("brand_a", "brand_b")
              .agg(F.count("*").alias("n_grids")).where(F.col("n_grids") >= least_shared))
    known = shared.join(shares.toDF("brand_a", "a"), "brand_a").join(shares.toDF("brand_b", "b"), "brand_b")
    all_sizes = sorted((row.k, row.grids) for row in sizes.collect())
    return known.withColumn("expected", expected_grids(F.col("a"), F.col("b"), all_sizes)).select(
        "brand_a", "brand_b", "n_grids", "expected", (F.col("n_grids") / F.col("expected")).alias("lift"))


def brand_affinity(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of brands whose open stores share grids, and how much more often than expected."""
    ensure_checkpoint_dir(spark)
    placed = match.assign_first(open_branded_stores(tables.poi_info(spark, base)), typed_grid_index(spark, base), empty=None)
    return affinity(placed.where("grid_code is not null"))


# Runs of letters, and each two neighbouring Han characters, as names in Han characters have no spaces.
WORDS = r"([\p{L}\p{M}]+)"
HAN_PAIRS = r"(?=(\p{IsHan}{2}))"
# Stores whose id is a multiple of this are only predicted, never learned from.
TEST_EVERY = 10


def _words(name: str) -> Column:
    """The different words of a name, whatever its case; its numbers say nothing about the brand."""
    text = F.lower(F.upper(name))
    return F.array_distinct(F.concat(*[F.regexp_extract_all(text, F.lit(p), F.lit(1)) for p in (WORDS, HAN_PAIRS)]))


def brand_words(stores: DataFrame) -> DataFrame:
    """For every ``word`` in the names of ``stores``, its commonest ``brand`` and how far it can be trusted (``trust``).

    That is the brand's share in the stores with the word, counting one more store of no brand, so that rare words weigh less.
    """
    seen = stores.select(F.explode(_words("name")).alias("word"), "brand_id").groupBy("word", "brand_id").agg(F.count("*").alias("n"))
    top = seen.groupBy("word").agg(F.sum("n").alias("all"), F.max(F.struct("n", (-F.col("brand_id")).alias("b"))).alias("top"))
    return top.select("word", (F.col("top.n") / (F.col("all") + 1)).alias("trust"), (-F.col("top.b")).alias("brand"))


def predict_brands(stores: DataFrame, learning: DataFrame) -> DataFrame:
    """``stores`` (unique ``poi_id``, ``name``) with ``predicted``: the brand of the name's most trusted word.

    A name without known words gets the commonest brand; without learning stores it is null.
    """
    words = stores.select("poi_id", F.explode(_words("name")).alias("word")).join(brand_words(learning), "word")
    best = words.groupBy("poi_id").agg(F.max(F.struct("trust", (-F.col("brand")).alias("b"))).alias("best"))
    commonest = learning.groupBy("brand_id").agg(F.count("*").alias("n")).agg(F.max(F.struct("n", (-F.col("brand_id")).alias("b"))).alias("top"))
    return stores.join(best, "poi_id", "left").select(
        *stores.columns, F.coalesce(-F.col("best.b"), -commonest.select("top.b").scalar()).cast("int").alias("predicted"))


def missing_brands(spark: SparkSession, base: str) -> DataFrame:
    """A brand for every named store that lacks one, and for the test stores; the share of these predicted right is logged."""
    ensure_checkpoint_dir(spark)
    current = versions.current_versions(tables.poi_info(spark, base), columns=["name", "brand_id"])
    is_test = F.col("poi_id") % TEST_EVERY == 0
    learning = current.where(~is_test & F.col("brand_id").isNotNull())
    wanted = current.where(F.col("name").rlike(r"[^\s\p{Z}]") & (F.col("brand_id").isNull() | is_test))
    found = predict_brands(wanted.select("poi_id", "name", "brand_id"), learning).select("poi_id", "brand_id", "predicted").checkpoint()
    right = found.where(is_test & F.col("brand_id").isNotNull()).agg(F.avg((F.col("brand_id") == F.col("predicted")).cast("int"))).first()[0]
    log.info("share of test stores with the right brand: %s", right)
    return found


# ---------------------------------------------------------------- reference SQL

_OPEN_CTE = f"""
{sp.current_cte(columns=STORE_COLUMNS)},
kept AS (SELECT *, {sp.lon('location')} AS px, {sp.lat('location')} AS py FROM cur
         WHERE status = 1 AND off_date IS NULL AND brand_id IS NOT NULL),
pts AS (SELECT poi_id AS rid, * FROM kept WHERE px IS NOT NULL)"""

# Brute force over every two stores of a brand.
NEAREST_SAME_BRAND_STORE_SQL = f"""
WITH {_OPEN_CTE},
d AS (SELECT a.poi_id, a.brand_id, b.poi_id AS nearest_id, sqrt(pow(a.px - b.px, 2) + pow(a.py - b.py, 2)) AS distance
      FROM pts a JOIN pts b ON a.brand_id = b.brand_id AND a.poi_id <> b.poi_id)
SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY poi_id ORDER BY distance, nearest_id) = 1
"""

BRAND_AFFINITY_SQL = f"""
WITH {sp.TYPED_GRIDS_CTE}, {_OPEN_CTE}, {sp.pairs_cte('pts')},
s AS (SELECT rid, any_value(brand_id) AS brand, min(grid_code) AS grid FROM hits JOIN pts USING (rid) GROUP BY rid),
k AS (SELECT grid, count(*) AS k FROM s GROUP BY grid),
m AS (SELECT brand, count(*) / (SELECT count(*) FROM s) AS share FROM s GROUP BY brand),
u AS (SELECT DISTINCT brand, grid FROM s),
p AS (SELECT a.brand AS brand_a, b.brand AS brand_b, count(*) AS n_grids FROM u a JOIN u b USING (grid)
      WHERE a.brand < b.brand GROUP BY 1, 2 HAVING count(*) >= {LEAST_SHARED}),
e AS (SELECT brand_a, brand_b, n_grids, sum((1 - pow(1 - a.share, k)) * (1 - pow(1 - b.share, k))) AS expected
      FROM p JOIN m a ON a.brand = brand_a JOIN m b ON b.brand = brand_b CROSS JOIN k GROUP BY ALL)
SELECT *, n_grids / expected AS lift FROM e
"""
