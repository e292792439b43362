"""Jobs on stores and the map they live in: laws, and brute force on small tables."""

import random
import uuid

import pytest
from pyspark.sql import functions as F

import compare
from tessera.operators import prepare, ranged, versions
from tessera.operators.components import components
from tessera.plans import brands, history, recovery, rollout, seams, summaries
from tessera.plans.common import assign_raw_rows, raw_grid_index, typed_grid_index
from tessera.sources import tables


def _groups(links):
    """The smallest member reachable from each node, link by link."""
    root = {n: n for pair in links for n in pair}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in root}


def test_components_of_chains_stars_and_random_links(spark):
    pick = random.Random(3)
    links = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1100)]
    links += [(pick.randrange(2000, 2200), pick.randrange(2000, 2200)) for _ in range(120)]
    links = [(a, b) for a, b in links if a != b]
    found = {r.node: r.component for r in components(spark.createDataFrame([*links, (7, 7), (None, 5)], "a int, b int")).collect()}
    assert found == _groups(links)


def test_seams_close_as_in_brute_force(spark, odd):
    grids = tables.grid_shapes(spark, odd).limit(400).collect()
    corners = sorted({(c.lon, c.lat) for g in grids for c in (g.down_left, g.down_right, g.up_right, g.up_left)
                      if c is not None and c.lon is not None and c.lat is not None})
    near = [(a, b) for i, a in enumerate(corners) for b in corners[i + 1:]
            if abs(a[0] - b[0]) <= 1e-5 and ((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2) ** 0.5 <= 1e-5]
    groups = _groups(near)
    members = {}
    for corner, group in groups.items():
        members.setdefault(group, []).append(corner)
    closed = seams.seamless_grids(spark.createDataFrame(grids, tables.GRID_SHAPES))
    got = {r.grid_code: r for r in closed.collect()}
    assert len(got) == len(grids) and near
    for grid in grids:
        for name in ("down_left", "down_right", "up_right", "up_left"):
            corner, moved = getattr(grid, name), getattr(got[grid.grid_code], name)
            all_near = members.get(groups.get((corner.lon, corner.lat)))
            if all_near is None:
                assert moved == corner
            else:
                assert moved.lon == pytest.approx(sum(c[0] for c in all_near) / len(all_near), abs=2e-9)
                assert moved.lat == pytest.approx(sum(c[1] for c in all_near) / len(all_near), abs=2e-9)


@pytest.mark.parametrize("text,want", [
    ("121.4;31.2", (121.4, 31.2)), ("31.2, 121.4", (121.4, 31.2)), ("x=-5 y=+6.5", (-5.0, 6.5)), ("(121.4，31.2)", (121.4, 31.2)),
    ("200,31.2", (None, None)), ("121.4", (None, None)), ("", (None, None)), (None, (None, None)), ("1.2.3", (1.2, 3.0))])
def test_lenient_points(spark, text, want):
    row = recovery.lenient_points(spark.createDataFrame([(text,)], "location string")).first()
    assert (row._lon, row._lat) == want


def test_one_district_is_matched_from_its_own_parts(spark, small, scratch):
    root = f"{scratch}/parts"
    summaries.store_by_district(tables.grid_shapes(spark, small), tables.poi_points(spark, small), root)
    whole = summaries.match_stored(spark, root)
    bucket = whole.where("n_pois > 0").first().bucket
    alone = summaries.match_stored(spark, root, [bucket])
    assert compare.spark_rows(alone) == compare.spark_rows(whole.where(F.col("bucket") == bucket))
    parts = [line for line in alone._jdf.queryExecution().toString().splitlines() if "FileScan" in line and "/grids" in line]
    assert parts and all("bucket#" in line.split("PartitionFilters:")[1].split("PushedFilters")[0] for line in parts)


def test_history_does_not_depend_on_batches(spark, odd, scratch):
    index = typed_grid_index(spark, odd)
    rows = tables.poi_info(spark, odd).where("poi_id % 20 = 0")
    late = F.pmod(F.xxhash64("update_time"), F.lit(2)) == 0
    histories = []
    for batches in ([rows], [rows.where(~late), rows.where(late), rows.where(~late)]):
        root = f"{scratch}/{uuid.uuid4().hex}"
        for batch in batches:
            history.merge_versions(batch, root, index, width=500)
        histories.append(compare.spark_rows(history.read_history(spark, root)))
        kept = ranged.read(spark, root, history.VERSIONS)
        assert kept.count() == rows.select("poi_id", "update_time").distinct().count()
    assert histories[0] == histories[1]


def test_large_grids_of_a_map_in_text_form(spark, scratch):
    # A made-up map: the world, a wide strip and a small grid.
    def row(code, x0, x1, y0, y1):
        return (code, f"{(x0 + x1) / 2},{(y0 + y1) / 2}", f"{x0},{y0}", f"{x1},{y0}", f"{x1},{y1}", f"{x0},{y1}", 1)

    boxes = {"c": (-180, 180, -90, 90), "b": (0, 40, 10, 11), "a": (1.0, 1.001, 10.5, 10.501)}
    spark.createDataFrame([row(code, *box) for code, box in boxes.items()], tables.GRID_INFO).write.parquet(f"{scratch}/grid_info.parquet")
    stores = spark.createDataFrame([(1, "1.0005,10.5005"), (2, "1.5,10.5"), (3, "-70,-70"), (4, "?")], "poi_id long, location string")
    found = assign_raw_rows(stores, raw_grid_index(spark, scratch)).collect()
    assert {r.poi_id: r.grid_code for r in found} == {1: "a", 2: "b", 3: "c", 4: ""}


def _square(spark, code, x, valid=True):
    corner = [(x, 0.0), (x + 1, 0.0), (x + 1, 1.0), (x, 1.0)]
    text = [f"{a},{b}" for a, b in corner] if valid else ["?"] * 4
    row = (code, f"{x + .5},0.5", *text, 1)
    return prepare.polygons_from_text(spark.createDataFrame([row], tables.GRID_INFO))


def test_changed_grids_move_their_stores(spark, scratch):
    stores = spark.createDataFrame([(1, (0.5, 0.5)), (1, (0.5, 0.5)), (2, (0.5, 1.5)), (3, None)],
                                   "poi_id long, location struct<lat:double,lon:double>")

    def codes():
        return sorted((r.poi_id, r.grid_code) for r in rollout.assignments(spark, stores, f"{scratch}/map").collect())

    def change(*grid, **kind):
        rollout.apply_grids(stores, _square(spark, *grid, **kind), f"{scratch}/map")
        return codes()

    assert change("b", 0.0) == [(1, "b"), (1, "b"), (2, ""), (3, "")]
    assert change("a", 0.0) == [(1, "a"), (1, "a"), (2, ""), (3, "")]
    assert change("a", 1.0) == [(1, "b"), (1, "b"), (2, "a"), (3, "")]
    assert change("a", 1.0) == [(1, "b"), (1, "b"), (2, "a"), (3, "")]
    assert change("b", 0.0, valid=False) == [(1, ""), (1, ""), (2, "a"), (3, "")]


def test_brands_by_name(spark):
    # Names made up for the test.
    learning = spark.createDataFrame([("Lumo Shop 1", 5), ("LUMO store", 5), ("Karu shop", 6), ("大山面馆", 7)], "name string, brand_id int")
    names = ["  lumo SHOP 99 ", "karu", "北京大山", "123", "unknown " * 500]
    stores = spark.createDataFrame(list(enumerate(names)), "poi_id long, name string")
    found = {r.poi_id: r.predicted for r in brands.predict_brands(stores, learning).collect()}
    assert found == {0: 5, 1: 6, 2: 7, 3: 5, 4: 5}
    nothing = brands.predict_brands(stores, learning.where("false"))
    assert {r.predicted for r in nothing.collect()} == {None}


def test_brands_of_stores_not_learned_from(spark, odd):
    known = tables.poi_info(spark, odd).where("poi_id % 10 <> 0 and brand_id is not null").select("brand_id").distinct()
    tested = brands.missing_brands(spark, odd).where("poi_id % 10 = 0").join(known, "brand_id")
    assert tested.agg(F.avg((F.col("brand_id") == F.col("predicted")).cast("int"))).first()[0] >= 0.7


def test_expected_grids_for_many_pairs_and_sizes(spark):
    sizes = [(k, 1 + k % 5) for k in range(1, 60)]
    pairs = [(i / 400, j / 900) for i in range(1, 20) for j in range(1, 20)]
    found = spark.createDataFrame(pairs, "a double, b double").select("a", "b", brands.expected_grids(F.col("a"), F.col("b"), sizes).alias("e"))
    for a, b, e in found.collect():
        assert e == pytest.approx(sum(n * (1 - (1 - a) ** k) * (1 - (1 - b) ** k) for k, n in sizes), rel=1e-12)


def test_newest_versions_of_ranges_need_one_shuffle(spark, odd):
    poi = tables.poi_info(spark, odd)
    newest = versions.current_versions(ranged.by_range(poi, "poi_id", 1000), within="part")
    assert newest._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert compare.spark_rows(newest.select(*poi.columns)) == compare.spark_rows(versions.current_versions(poi))
