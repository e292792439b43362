"""Laws, plan shapes, round trips and sketch accuracy of the jobs."""

import math
import os
import uuid

import pytest
from pyspark.sql import functions as F

import compare
from tessera.operators import index as idx
from tessera.operators import match, prepare, ranged, snapshots
from tessera.operators.sinks import write_csv_report
from tessera.plans import approx, assignment, stores, upsert
from tessera.plans.common import raw_grid_index
from tessera.sources import  tables
from tessera.streaming import jobs

SLOW_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_assignment_plan_is_an_equi_join(spark, small):
    df = assignment.assign_stores(tables.poi_info(spark, small), tables.grid_info(spark, small))
    plan = _plan(df)
    assert "HashJoin" in plan
    for node in SLOW_NODES:
        assert node not in plan


def test_one_output_row_per_input_row(spark, odd):
    poi = tables.poi_info(spark, odd)
    out = assignment.assign_stores(poi, tables.grid_info(spark, odd))
    assert out.count() == poi.count()
    assert out.where(F.col("grid_code").isNull()).count() == 0


def test_result_does_not_depend_on_cell_size(spark, small):
    from tessera.operators import prepare
    from tessera.operators import index as idx
    from tessera.plans.common import assign_raw_rows
    poi, grids = tables.poi_info(spark, small), tables.grid_info(spark, small)
    results = []
    for bits in (20, 26, 30, 34):
        index = idx.build_index(prepare.polygons_from_text(grids), bits=bits)
        results.append(compare.spark_rows(assign_raw_rows(poi, index)))
    assert all(r == results[0] for r in results[1:])


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_shuffled_join_equals_broadcast_join(spark, request, folder):
    from tessera.operators import prepare
    from tessera.operators import index as idx
    from tessera.plans.common import assign_raw_rows
    base = request.getfixturevalue(folder)
    poi, grids = tables.poi_info(spark, base), tables.grid_info(spark, base)
    polys = prepare.polygons_from_text(grids)
    small_index = idx.build_index(polys)
    big_index = idx.build_index(polys, broadcast_bytes=0)
    assert small_index.broadcast and not big_index.broadcast
    expected = compare.spark_rows(assign_raw_rows(poi, small_index))
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        shuffled = assign_raw_rows(poi, big_index)
        plan = _plan(shuffled)
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        assert "BroadcastHashJoin" not in plan
        got = compare.spark_rows(shuffled)
    finally:
        spark.conf.set(key, before)
    assert got == expected


def test_finer_cells_when_a_cell_is_crowded(spark, small):
    from tessera.operators import prepare
    from tessera.operators import index as idx
    polys = prepare.polygons_from_text(tables.grid_info(spark, small))
    n_grids = polys.where(F.col("corners_valid")).count()
    coarse = idx.build_index(polys, bits=20, max_cell_grids=10_000)
    crowded = idx.build_index(polys, bits=20, max_cell_grids=4)
    assert coarse.bits == 20
    assert crowded.bits > 20
    assert crowded.max_cell_grids < coarse.max_cell_grids
    assert crowded.n_entries <= 4 * idx.MAX_ENTRIES_PER_GRID * n_grids


@pytest.mark.parametrize("broadcast_bytes", [None, 0])
def test_grids_of_any_size_take_few_entries(spark, small, broadcast_bytes):
    shapes = tables.grid_shapes(spark, small)
    polys = prepare.polygons_from_typed(shapes)
    def box(code, x0, x1, y0, y1):
        corner = {name: (y, x) for name, x, y in (
            ("up_left", x0, y1), ("down_left", x0, y0), ("down_right", x1, y0), ("up_right", x1, y1))}
        return (code, *corner.values(), None, 1)
    large = {"A world": (-180.0, 180.0, -90.0, 90.0), "B land": (100.0, 121.5, 20.0, 50.0), "Z strip": (121.0, 122.0, 31.2, 31.2001)}
    more = prepare.polygons_from_typed(spark.createDataFrame([box(k, *v) for k, v in large.items()], tables.GRID_SHAPES))
    alone = idx.build_index(polys)
    index = idx.build_index(polys.union(more), broadcast_bytes=broadcast_bytes)
    assert not alone.coarser and index.bits == alone.bits
    assert index.n_entries <= alone.n_entries + idx.MAX_ENTRIES_PER_GRID
    assert sum(c.n_entries for c in index.coarser) <= len(large) * idx.COARSE_ENTRIES
    points = prepare.points_from_struct(tables.poi_points(spark, small).select("poi_id", "location"))
    found = points.select("poi_id", "_lon", "_lat")
    got = {(r.poi_id, r._lon, r._lat): r.codes for r in match.attach_candidates(found, index).select(
        "poi_id", "_lon", "_lat", match.all_codes().alias("codes")).collect()}
    for r in match.attach_candidates(found, alone).select("poi_id", "_lon", "_lat", match.all_codes().alias("codes")).collect():
        inside = [k for k, (x0, x1, y0, y1) in large.items() if r._lon is not None and x0 < r._lon < x1 and y0 < r._lat < y1]
        assert (got[r.poi_id, r._lon, r._lat] or []) == sorted([*(r.codes or []), *inside])


def test_report_of_many_parts_is_what_spark_writes(spark, scratch):
    # Made-up texts with all that CSV quotes, in several parts, some of them empty.
    texts = ["a,b", 'say "x"', "two\nlines", " padded ", "", None, "网格", "back\\slash"]
    rows = spark.createDataFrame([(t, str(i)) for i, t in enumerate(texts * 40)], "t string, n string").repartition(7).where("n > '2'")
    options = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    rows.write.options(**options).csv(f"{scratch}/parts")
    assert write_csv_report(rows, f"{scratch}/one")

    def lines(folder):
        names = [f for f in os.listdir(folder) if f.startswith("part-")]
        return len(names), sorted(b"".join(open(os.path.join(folder, f), "rb").read() for f in names).split(b"\n"))

    assert lines(f"{scratch}/one") == (1, lines(f"{scratch}/parts")[1])
    read = spark.read.schema(rows.schema).options(multiLine=True, **options).csv(f"{scratch}/one")
    assert read.count() == rows.count()


def _batches(poi, k):
    part = F.pmod(F.xxhash64(*poi.columns), F.lit(k))
    return [poi.where(part == i) for i in range(k)]


def test_upsert_ignores_split_and_order(spark, odd, scratch):
    poi = tables.poi_info(spark, odd)
    index = raw_grid_index(spark, odd)
    results = []
    for k, order in ((1, [0]), (3, [2, 0, 1]), (3, [1, 2, 0, 2, 1])):
        root = os.path.join(scratch, f"target_{k}_{len(order)}")
        batches = _batches(poi, k)
        for i in order:
            upsert.merge_batch(batches[i], root, index)
        results.append(compare.spark_rows(upsert.read_target(spark, root)))
    assert results[0] == results[1] == results[2]
    con = compare.duck(odd)
    from tessera.plans import sqlparts as sp
    sql = f"""WITH {sp.RAW_GRIDS_CTE}, {sp.current_cte()}, {sp.assigned_cte('cur')}
              SELECT {assignment._POI_COLS}, coalesce(grid_code, '') AS grid_code FROM assigned"""
    assert results[0] == compare.duck_rows(con, sql)


def test_stopped_merge_leaves_table_as_before(spark, odd, scratch):
    root = os.path.join(scratch, "target")
    poi = tables.poi_info(spark, odd)
    upsert.merge_batch(poi, root, None)
    before = compare.spark_rows(upsert.read_target(spark, root, with_grid=False))
    # a merge that died before committing leaves rows, and a commit without its _SUCCESS marker
    poi.limit(3).write.parquet(os.path.join(root, "rows", "unfinished", "part=0"))
    commits = ranged.commits(root)
    os.makedirs(snapshots.snapshot_path(commits, snapshots.next_version(spark, commits)))
    assert compare.spark_rows(upsert.read_target(spark, root, with_grid=False)) == before


def test_small_batches_rewrite_only_their_ranges(spark, small, scratch):
    root = os.path.join(scratch, "target")
    poi = tables.poi_info(spark, small)
    ids = sorted({r.poi_id for r in poi.select("poi_id").collect()})
    width = (ids[-1] - ids[0]) // 6 + 1
    upsert.merge_batch(poi, root, width=width)
    before = ranged.layout(spark, root)
    newer = poi.where(F.col("poi_id") == ids[5]).limit(1).withColumn("update_time", F.lit("2030-01-01").cast("timestamp"))
    upsert.merge_batch(newer.withColumn("name", F.lit("renamed")), root, width=width)
    after = ranged.layout(spark, root)
    assert len(before) >= 6 and [k for k in after if after[k] != before.get(k)] == [ids[5] // width]
    found = upsert.read_target(spark, root, with_grid=False)
    assert found.count() == len(ids) and found.where("name = 'renamed'").count() == 1
    version = upsert.merge_batch(poi.limit(0), root, width=width)
    assert ranged.layout(spark, root) == after and version == 1
    with pytest.raises(ValueError):
        upsert.merge_batch(poi, root, width=width + 1)


def test_streams_survive_restart(spark, small, scratch):
    poi = tables.poi_info(spark, small)
    landing = os.path.join(scratch, "landing")
    index = raw_grid_index(spark, small).materialize(os.path.join(scratch, "index"))
    out, counts, target = (os.path.join(scratch, n) for n in ("out", "counts", "target"))
    valid, bad = os.path.join(scratch, "valid"), os.path.join(scratch, "bad")
    part = F.pmod(F.xxhash64(*poi.columns), F.lit(3))
    for wave in range(3):
        poi.where(part == wave).repartition(2).write.mode("append").parquet(landing)
        jobs.assignment_stream(spark, landing, index, out, os.path.join(scratch, "ck1"), files_per_batch=1)
        jobs.grid_counts_stream(spark, landing, index, counts, os.path.join(scratch, "ck2"), files_per_batch=1)
        jobs.current_version_stream(spark, landing, target, os.path.join(scratch, "ck3"), files_per_batch=1)
        jobs.location_quarantine_stream(spark, landing, valid, bad, os.path.join(scratch, "ck4"), files_per_batch=1)
    con = compare.duck(small)
    assert compare.spark_rows(spark.read.parquet(out)) == compare.duck_rows(con, assignment.STORE_GRID_ASSIGNMENT_SQL)
    by_grid = assignment.store_grid_assignment(spark, small).groupBy("grid_code").count()
    assert compare.spark_rows(jobs.read_counts(spark, counts)) == compare.spark_rows(by_grid)
    assert compare.spark_rows(upsert.read_target(spark, target, with_grid=False)) == \
        compare.duck_rows(con, stores.POI_CURRENT_VERSION_SQL)
    assert spark.read.parquet(valid).count() + spark.read.parquet(bad).count() == poi.count()


def test_approx_distinct_cells_within_bound(spark, small):
    con = compare.duck(small)
    exact_cells, exact_rows = con.execute(approx.DISTINCT_CELLS_EXACT_SQL).fetchone()
    row = approx.approx_distinct_cells(spark, small).first()
    assert row.n_valid_rows == exact_rows
    assert abs(row.n_cells - exact_cells) <= 0.05 * exact_cells


def test_approx_quantiles_within_rank_bound(spark, small):
    con = compare.duck(small)
    loads = sorted(r[1] for r in con.execute(approx.GRID_LOADS_SQL).fetchall())
    n = len(loads)
    for row in approx.approx_grid_load_quantiles(spark, small).collect():
        target = math.ceil(row.q * n)
        lo, hi = max(target - 0.01 * n, 1), min(target + 0.01 * n, n)
        allowed = set(loads[int(math.ceil(lo)) - 1:int(math.floor(hi))])
        assert row.load in allowed


def test_previous_row_across_partitions(spark):
    from pyspark.sql import Window
    from tessera.operators import sequence
    # Made-up versions: key 1 holds most rows, so it spans several range partitions.
    rows = [(1, i, f"g{i // 7}") for i in range(300)] + [(k, i, None if i % 3 == 0 else f"h{i % 2}")
                                                        for k in range(2, 40) for i in range(5)]
    rows += [(1, 5, "g0"), (7, 2, None)]
    df = spark.createDataFrame(rows, "k long, t long, g string")
    got = sequence.with_previous(df, "k", ["t"], ["t", "g"], partitions=8)
    w = Window.partitionBy("k").orderBy("t", "g")
    want = df.select("k", "t", "g", F.lag("t").over(w).alias("prev_t"), F.lag("g").over(w).alias("prev_g"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    plan = _plan(got)
    assert "MapInPandas" in plan and "Window [lag" not in plan
