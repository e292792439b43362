"""Golden and boundary cases for parsing, geohash cells and containment."""

import pytest
from pyspark.sql import functions as F

from tessera.functions import geohash as gh
from tessera.functions import geometry as geo
from tessera.functions.coords import parse_location, with_parsed


def _one(spark, cols, rows, schema):
    return spark.createDataFrame(rows, schema).select(*cols).collect()


# Coordinates of the sample points with their 6- and 12-character geohashes.
GOLDEN_POINTS = [
    (121.82914948336449, 31.48883550703687, "wtwehk", "wtwehk37bbqh"),
    (121.367369, 31.103366, "wtw2cy", "wtw2cy1n0xtt"),
    (121.36808448347708, 31.10422000705052, "wtw2cy", "wtw2cy3e1qg5"),
    (121.527017, 31.256097, "wtw3v3", "wtw3v3vrbwz9"),
    (121.392350, 31.240912, "wtw3dr", "wtw3dr5pwb0e"),
]


def test_geohash_golden(spark):
    df = spark.createDataFrame([(x, y) for x, y, _, _ in GOLDEN_POINTS], "lon double, lat double")
    got = df.select(gh.geohash(F.col("lon"), F.col("lat"), 30).alias("g6"),
                    gh.geohash(F.col("lon"), F.col("lat"), 60).alias("g12"),
                    gh.geohash(F.col("lon"), F.col("lat"), 12).alias("b12")).collect()
    assert [(r.g6, r.g12) for r in got] == [(a, b) for _, _, a, b in GOLDEN_POINTS]
    assert {r.b12 for r in got} == {"wts"}


@pytest.mark.parametrize("lon,lat,bits,want", [
    (-5.6, 42.6, 25, "ezs42"),
    (10.40744, 57.64911, 55, "u4pruydqqvj"),
    (0.0, 0.0, 30, "s00000"),
    (180.0, 90.0, 30, "zzzzzz"),
    (-180.0, -90.0, 30, "000000"),
])
def test_geohash_edges(spark, lon, lat, bits, want):
    row = spark.createDataFrame([(lon, lat)], "lon double, lat double").select(
        gh.geohash(F.col("lon"), F.col("lat"), bits).alias("g")).first()
    assert row.g == want


def test_geohash_null_point(spark):
    row = spark.createDataFrame([(None, 1.0)], "lon double, lat double").select(
        gh.geohash(F.col("lon"), F.col("lat"), 30).alias("g")).first()
    assert row.g is None


def _bisect(lon, lat, bits):
    """Reference geohash by bisection of the half-open intervals."""
    lo_x, hi_x, lo_y, hi_y = -180.0, 180.0, -90.0, 90.0
    code = 0
    for k in range(bits):
        if k % 2 == 0:
            mid = (lo_x + hi_x) / 2
            bit = 1 if lon >= mid else 0
            lo_x, hi_x = (mid, hi_x) if bit else (lo_x, mid)
        else:
            mid = (lo_y + hi_y) / 2
            bit = 1 if lat >= mid else 0
            lo_y, hi_y = (mid, hi_y) if bit else (lo_y, mid)
        code = (code << 1) | bit
    chars = (bits + 4) // 5
    code <<= 5 * chars - bits
    return "".join(gh.ALPHABET[(code >> (5 * (chars - 1 - i))) & 31] for i in range(chars))


def test_geohash_agrees_with_bisection(spark):
    import random
    rnd = random.Random(7)
    pts = [(rnd.uniform(-179.9, 179.9), rnd.uniform(-89.9, 89.9)) for _ in range(300)]
    pts += [(121.0 + rnd.random(), 31.0 + rnd.random()) for _ in range(300)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    for bits in (1, 5, 12, 25, 30, 37, 60):
        got = [r.g for r in df.select(gh.geohash(F.col("lon"), F.col("lat"), bits).alias("g")).collect()]
        assert got == [_bisect(x, y, bits) for x, y in pts], bits


PARSE_CASES = [
    ("121.3,31.1", (121.3, 31.1, None)),
    (" 121.3 , 31.1 ", (121.3, 31.1, None)),
    ("(121.3,31.1)", (121.3, 31.1, None)),
    ("\t121.3,31.1\t", (121.3, 31.1, None)),
    ("-5.6,+42.6", (-5.6, 42.6, None)),
    (None, (None, None, "missing")),
    ("", (None, None, "missing")),
    ("   ", (None, None, "missing")),
    ("5", (None, None, "format")),
    ("1,2,3", (None, None, "format")),
    ("1,2,", (None, None, "format")),
    ("a,b", (None, None, "format")),
    ("NaN,1", (None, None, "format")),
    ("1e2,3", (None, None, "format")),
    ("121.3;31.1", (None, None, "format")),
    ("121.3，31.1", (None, None, "format")),
    ("((121.3,31.1))", (None, None, "format")),
    ("( 121.3,31.1)", (None, None, "format")),
    ("(121.3,31.1", (None, None, "format")),
    ("31.1,121.3", (None, None, "range")),
    ("181,0", (None, None, "range")),
    ("180,90", (180.0, 90.0, None)),
]


def test_parse_location(spark):
    df = spark.createDataFrame([(t,) for t, _ in PARSE_CASES], "t string")
    p = parse_location(F.col("t"))
    got = [tuple(r) for r in df.select(p.lon, p.lat, p.reason).collect()]
    assert got == [want for _, want in PARSE_CASES]
    staged = with_parsed(df, {"t": "p_"}).select("p_lon", "p_lat", "p_reason").collect()
    assert [tuple(r) for r in staged] == [want for _, want in PARSE_CASES]


def test_parse_latlon_order(spark):
    df = spark.createDataFrame([("31.1,121.3",)], "t string")
    p = parse_location(F.col("t"), order="latlon")
    assert tuple(df.select(p.lon, p.lat, p.reason).first()) == (121.3, 31.1, None)


GRID1 = [(121.366733, 31.103059), (121.369435, 31.103063), (121.369436, 31.105381), (121.366733, 31.105378)]
GRID2 = [(121.825066, 30.931237), (121.827758, 30.931231), (121.827758, 30.93355), (121.825066, 30.933555)]
GRID3 = [(121.39106, 31.239887), (121.39376, 31.239889), (121.39376, 31.242207), (121.39106, 31.242206)]


def _contains(spark, ring, points):
    cols = []
    for i, (x, y) in enumerate(ring):
        cols += [F.lit(x).alias(f"x{i}"), F.lit(y).alias(f"y{i}")]
    df = spark.createDataFrame(points, "px double, py double").select("px", "py", *cols)
    corners = [(F.col(f"x{i}"), F.col(f"y{i}")) for i in range(4)]
    return [r.c for r in df.select(geo.contains(F.col("px"), F.col("py"), corners).alias("c")).collect()]


def test_containment_golden(spark):
    assert _contains(spark, GRID1, [(121.367369, 31.103366)]) == [True]
    assert _contains(spark, GRID2, [(121.527017, 31.256097)]) == [False]
    assert _contains(spark, GRID3, [(121.392350, 31.240912)]) == [True]


def test_containment_boundaries(spark):
    corner = GRID1[0]
    left_edge = (121.366733, 31.104)
    assert _contains(spark, GRID1, [corner, left_edge]) == [False, False]
    # the same ring listed clockwise gives the same answers
    clockwise = list(reversed(GRID1))
    pts = [(121.367369, 31.103366), corner, left_edge, (121.3, 31.1)]
    assert _contains(spark, clockwise, pts) == _contains(spark, GRID1, pts)


def test_containment_concave(spark):
    # An arrow-head quadrilateral: the notch at (1, 1) is outside.
    ring = [(0.0, 0.0), (2.0, 1.0), (0.0, 2.0), (1.0, 1.0)]
    pts = [(0.5, 1.0), (1.5, 1.0), (0.8, 0.5), (1.0, 1.0), (0.25, 0.125)]
    # (0.5, 1.0): left of the reflex corner (1, 1) -> outside; (1.5, 1.0) inside;
    # (0.8, 0.5) inside the lower arm; (1, 1) is the reflex corner; (0.25, 0.125) on an edge.
    assert _contains(spark, ring, pts) == [False, True, True, False, False]


def test_null_point_not_contained(spark):
    assert _contains(spark, GRID1, [(None, 31.104)]) == [False]


def test_wkt(spark):
    df = spark.createDataFrame([(121.3667330001, 31.0, 180.0)], "a double, b double, c double")
    row = df.select(geo.wkt_point(F.col("a"), F.col("b")).alias("p"), geo.wkt_number(F.col("c")).alias("c")).first()
    assert row.p == "POINT (121.366733 31)"
    assert row.c == "180"
