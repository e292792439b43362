"""Map-quality jobs against brute force, and on a small map built in the test."""

import itertools
import math
import os
import random
import uuid

import numpy as np
import pytest

import compare
from tessera.operators import clip, rings
from tessera.plans import mapquality, neighbours
from tessera.sources import tables


def _overlap(a, b):
    return clip.overlap_areas(np.array([a]), np.array([b]))[0]


def _raster_overlap(a, b, n=400):
    """Overlap area by counting the centres of an n x n raster over the boxes' intersection."""
    def inside(pt, quad):
        return rings._point_in_ring(pt, quad)
    x0 = max(min(p[0] for p in a), min(p[0] for p in b))
    x1 = min(max(p[0] for p in a), max(p[0] for p in b))
    y0 = max(min(p[1] for p in a), min(p[1] for p in b))
    y1 = min(max(p[1] for p in a), max(p[1] for p in b))
    if x1 <= x0 or y1 <= y0:
        return 0.0
    dx, dy = (x1 - x0) / n, (y1 - y0) / n
    hits = sum(1 for i in range(n) for j in range(n)
               if inside((x0 + (i + .5) * dx, y0 + (j + .5) * dy), a)
               and inside((x0 + (i + .5) * dx, y0 + (j + .5) * dy), b))
    return hits * dx * dy


SQUARE = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0)]


@pytest.mark.parametrize("a,b,want", [
    (SQUARE, [(0.5, 0.5), (1.5, 0.5), (1.5, 1.5), (0.5, 1.5)], 0.25),
    (SQUARE, list(reversed(SQUARE)), 1.0),
    (SQUARE, [(1.0, 0.0), (2.0, 0.0), (2.0, 1.0), (1.0, 1.0)], 0.0),
])
def test_overlap_area_exact_cases(a, b, want):
    assert _overlap(a, b) == pytest.approx(want, abs=1e-12)


def test_overlap_area_concave_against_raster():
    arrow = [(0.0, 0.0), (2.0, 1.0), (0.0, 2.0), (1.0, 1.0)]
    box = [(0.5, 0.2), (1.8, 0.2), (1.8, 1.5), (0.5, 1.5)]
    assert _overlap(arrow, box) == pytest.approx(_raster_overlap(arrow, box), rel=0.02)


def _typed_quads(spark, base):
    rows = tables.grid_shapes(spark, base).collect()
    out = {}
    for r in rows:
        corners = [r.down_left, r.down_right, r.up_right, r.up_left]
        if all(c is not None and c.lon is not None and c.lat is not None for c in corners):
            out[r.grid_code] = [(c.lon, c.lat) for c in corners]
    return out


def test_overlapping_grids_against_all_pairs(spark, small):
    quads = _typed_quads(spark, small)
    want = {}
    for (ca, qa), (cb, qb) in itertools.combinations(sorted(quads.items()), 2):
        area = _overlap(qa, qb)
        if area >= mapquality.MIN_OVERLAP_AREA:
            want[(ca, cb)] = area
    got = {(r.grid_a, r.grid_b): r.overlap_area for r in mapquality.overlapping_grids(spark, small).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9)


def test_grid_adjacency_against_all_pairs(spark, small):
    quads = _typed_quads(spark, small)
    tol = mapquality.EDGE_TOLERANCE

    def d(p, q):
        return max(abs(p[0] - q[0]), abs(p[1] - q[1]))

    def shares(qa, qb):
        for i in range(4):
            a0, a1 = qa[i], qa[(i + 1) % 4]
            for j in range(4):
                b0, b1 = qb[j], qb[(j + 1) % 4]
                if min(max(d(a0, b1), d(a1, b0)), max(d(a0, b0), d(a1, b1))) <= tol:
                    return True
        return False

    want = {(ca, cb) for (ca, qa), (cb, qb) in itertools.combinations(sorted(quads.items()), 2) if shares(qa, qb)}
    got = {(r.grid_a, r.grid_b) for r in mapquality.grid_adjacency(spark, small).collect()}
    assert got == want


SIZE, LEFT, BOTTOM = 0.002, 121.0, 31.0


@pytest.fixture()
def drawn(spark, scratch):
    """A function that stores a made-up map of boxes ``(x0, y0, x1, y1, district)``, in units of 0.002 degrees."""
    def store(boxes, noise=0.0, turned=False):
        draw = random.Random(5)
        rows = []
        for k, (x0, y0, x1, y1, district) in enumerate(boxes):
            def pt(x, y):
                return (BOTTOM + y * SIZE + draw.uniform(-noise, noise), LEFT + x * SIZE + draw.uniform(-noise, noise))
            corners = [pt(x0, y1), pt(x0, y0), pt(x1, y0), pt(x1, y1)]
            rows.append((f"G{k:04}", *(reversed(corners) if turned and k % 3 == 0 else corners), None, district))
        base = os.path.join(scratch, uuid.uuid4().hex)
        spark.createDataFrame(rows, tables.GRID_SHAPES).write.parquet(os.path.join(base, "grid_shapes.parquet"))
        return base
    return store


def lattice(n, missing, district=7):
    return [(i, j, i + 1, j + 1, district) for i, j in itertools.product(range(n), range(n)) if not missing(i, j)]


def test_each_hole_is_one_row(spark, drawn):
    """Gaps of 1 x 1, 3 x 3 and 10 x 10 squares, two that touch in a corner, and one that half squares leave."""
    gaps = {(1, 1, 2, 2), (3, 3, 6, 6), (7, 7, 17, 17), (2, 10, 3, 11), (3, 11, 4, 12), (10, 2, 11, 3)}
    def missing(i, j):
        return any(x0 <= i < x1 and y0 <= j < y1 for x0, y0, x1, y1 in gaps)
    half = [(10, 2, 11, 2.5, 7), (18.5, 18.5, 19.5, 19.5, 8)]
    base = drawn(lattice(20, missing) + half, noise=2e-6, turned=True)
    found = sorted((round(h.area / SIZE**2, 1), round((h.lon - LEFT) / SIZE, 1)) for h in mapquality.map_holes(spark, base).collect())
    assert found == sorted([(1, 1.5), (9, 4.5), (100, 12), (1, 2.5), (1, 3.5), (0.5, 10.5)])


def test_outline_is_a_union(spark, drawn):
    """Overlapping, repeated and half-height squares around a missing middle, and a district of two parts."""
    ring = lattice(3, lambda i, j: (i, j) in ((1, 1), (2, 2)))
    ring += [(2, 2, 3, 2.5, 7), (2, 2.5, 3, 3, 7), (0, 0, 1, 1, 7), (0.5, 0.5, 1.5, 1, 7), (0, 0, 3, 1, 7)]
    base = drawn([*ring, (3, 0, 4, 1, 9), (5, 0, 6, 1, 9), (5.5, 0.5, 7, 2, 9)])
    one, two = sorted(mapquality.district_outline(spark, base).collect(), key=lambda r: r.district_code)
    assert (one.n_grids, one.n_rings, two.n_grids, two.n_rings) == (12, 2, 3, 2)
    assert one.area == pytest.approx(8 * SIZE**2, rel=1e-5) and two.area == pytest.approx((1 + 1 + 2.25 - 0.25) * SIZE**2, rel=1e-5)
    assert one.perimeter == pytest.approx(16 * SIZE) and two.perimeter == pytest.approx((4 + 4 + 6 - 2) * SIZE)
    assert one.outline.startswith("MULTIPOLYGON (((") and one.outline.count("), (") == 1
    assert two.outline.count(")), ((") == 1


def test_pairs_of_grids_of_all_sizes(spark, drawn):
    boxes = [*lattice(3, lambda i, j: False), (-20_000, -9_000, 20_000, 9_000, 1), (0.5, 0.5, 200, 0.6, 1)]
    polys = mapquality.typed_polygons(spark, drawn(boxes))
    found = sorted((r.a_grid_code, r.b_grid_code) for r in mapquality.grid_pairs(polys).collect())
    def meet(a, b):
        return max(a[0], b[0]) <= min(a[2], b[2]) and max(a[1], b[1]) <= min(a[3], b[3])
    assert found == [(f"G{i:04}", f"G{j:04}") for i, j in itertools.combinations(range(len(boxes)), 2) if meet(boxes[i], boxes[j])]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_district_from_neighbours_against_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)
    compare.assert_same(neighbours.district_from_neighbours(spark, base), compare.duck(base),
                        neighbours.DISTRICT_FROM_NEIGHBOURS_SQL)


def test_nearest_labels_with_a_crowded_spot(spark):
    # Made-up stores: forty training stores share one spot, a few lie around it,
    # and queries sit on the crowded spot, next to it and far away.
    train = [(i, i % 4, 121.5, 31.2) for i in range(40, 0, -1)]
    train += [(100 + i, 7, 121.5 + 0.0001 * i, 31.2) for i in range(1, 6)]
    train += [(200, 9, 122.5, 32.0)]
    queries = [(1, 121.5, 31.2), (2, 121.5, 31.2), (3, 121.5003, 31.2), (4, 123.0, 33.0)]
    k = 5
    want = set()
    for qid, qx, qy in queries:
        ranked = sorted(train, key=lambda t: (math.hypot(qx - t[2], qy - t[3]), t[0]))[:k]
        want |= {(qid, t[1], r + 1) for r, t in enumerate(ranked)}
    q = spark.createDataFrame(queries, "poi_id long, qx double, qy double")
    t = spark.createDataFrame(train, "t_id long, label int, tx double, ty double")
    got = {(r.poi_id, r.label, r.rank) for r in neighbours.nearest_labels(q, t, k).collect()}
    assert got == want


def test_remote_places_keep_few_candidates(spark):
    """Two crowded spots, places far from both and places among them: none is compared with a whole crowd."""
    draw = np.random.default_rng(8)
    crowd = np.concatenate([draw.normal((121, 31), 0.003, (3000, 2)), draw.normal((122, 31.5), 0.003, (3000, 2))])
    remote = np.concatenate([draw.uniform((115, 25), (125, 35), (150, 2)), crowd[:150] + 1e-4])
    train = spark.createDataFrame([(i, i % 9, float(x), float(y)) for i, (x, y) in enumerate(crowd)], "t_id long, label int, tx double, ty double")
    queries = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(remote)], "poi_id long, qx double, qy double")
    found = neighbours.nearest_labels(queries, train, 5)
    got = {(r.poi_id, r["rank"]): (r.label, round(r.distance, 9)) for r in found.collect()}
    for i, place in enumerate(remote):
        distance = np.sqrt(((crowd - place) ** 2).sum(axis=1))
        for rank, j in enumerate(np.lexsort((np.arange(len(crowd)), distance))[:5], 1):
            assert got[i, rank] == (j % 9, round(distance[j], 9))
    assert neighbours.candidates(queries, train, 5).count() < 60 * len(remote)


def test_search_within_groups_compares_few_stores(spark):
    """Made-up stores, one group crowded and one with three members: exact, and each query meets few candidates."""
    draw = np.random.default_rng(4)
    places = np.concatenate([draw.uniform((121, 31), (122, 32), (6000, 2)), draw.uniform((100, 20), (140, 40), (3, 2))])
    group = np.repeat([1, 2], [6000, 3])
    rows = [(i, int(g), float(x), float(y)) for i, (g, (x, y)) in enumerate(zip(group, places, strict=True))]
    train = spark.createDataFrame([(i, g, g, x, y) for i, g, x, y in rows], "t_id long, own_group int, label int, tx double, ty double")
    queries = spark.createDataFrame(rows, "poi_id long, own_group int, qx double, qy double")
    found = neighbours.candidates(queries, train, 2, by="own_group").collect()
    assert len(found) < 4 * len(rows)
    best = {}
    for r in found:
        if r.poi_id != r.t_id:
            best[r.poi_id] = min(best.get(r.poi_id, (math.inf, -1)), (r.distance, r.t_id))
    for i in [*range(0, 6000, 7), 6000, 6001, 6002]:
        distance = np.where((group == group[i]) & (np.arange(len(group)) != i), np.hypot(*(places - places[i]).T), np.inf)
        assert best[i][1] == distance.argmin()
