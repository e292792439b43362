"""Planar quadrilateral geometry as unrolled column arithmetic.

A ring is given as four corners ``(x0, y0) .. (x3, y3)`` in order (either
winding, concave allowed); the closing edge runs from the last corner back to
the first.  Containment is strict: points on an edge or a corner are not
inside.  The test is a crossing count along +x that needs no division:

for an edge a -> b, ``c = (bx - ax)(py - ay) - (by - ay)(px - ax)``;
the point lies on the edge when ``c = 0`` and it is inside the edge's box;
the edge is crossed when ``(ay > py) != (by > py)`` and ``(c > 0) = (by > ay)``.
The point is inside when it lies on no edge and crosses an odd number of edges.

Coordinates are decimal values written as doubles.  A point placed exactly on
a slanted edge in decimal terms is usually a hair off the edge in binary, so
the sign of ``c`` is decided in double arithmetic only when it is clearly away
from zero, and otherwise recomputed exactly on the decimal values (the shortest
decimal form of each double, as ``decimal(17,14)``: three integer digits and
fourteen decimals; products and their difference stay exact in Spark's
``decimal(38,28)``).  The exact branch runs only for near-zero cases.

The four edges are unrolled so the whole test stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Corner = tuple[Column, Column]


def _edges(corners: Sequence[Corner]):
    n = len(corners)
    for i in range(n):
        yield corners[i], corners[(i + 1) % n]


# Exact decimal form of a coordinate, and the magnitude below which the sign
# of a double cross product is recomputed exactly (far above the error that
# binary rounding of the inputs can cause for edges of realistic length).
EXACT = "decimal(17,14)"
NEAR_ZERO = 1e-11


def _cross(a: Corner, b: Corner, px: Column, py: Column) -> Column:
    (ax, ay), (bx, by) = a, b
    return (bx - ax) * (py - ay) - (by - ay) * (px - ax)


def _exact_cross(a: Corner, b: Corner, px: Column, py: Column) -> Column:
    def d(v):
        return v.try_cast(EXACT)
    (ax, ay), (bx, by) = a, b
    return (d(bx) - d(ax)) * (d(py) - d(ay)) - (d(by) - d(ay)) * (d(px) - d(ax))


def orientation(a: Corner, b: Corner, px: Column, py: Column) -> Column:
    """Sign (-1, 0, 1) of the cross product (b - a) x (p - a), exact on the decimal values."""
    c = _cross(a, b, px, py)
    e = _exact_cross(a, b, px, py)
    exact = F.when(e > 0, F.lit(1)).when(e < 0, F.lit(-1)).otherwise(F.lit(0))
    return F.when(c > NEAR_ZERO, F.lit(1)).when(c < -NEAR_ZERO, F.lit(-1)).otherwise(exact)


def _on_segment(a: Corner, b: Corner, px: Column, py: Column, c: Column) -> Column:
    (ax, ay), (bx, by) = a, b
    return (
        (c == 0)
        & (px >= F.least(ax, bx)) & (px <= F.greatest(ax, bx))
        & (py >= F.least(ay, by)) & (py <= F.greatest(ay, by))
    )


def on_boundary(px: Column, py: Column, corners: Sequence[Corner]) -> Column:
    """True when the point lies on an edge or a corner of the ring."""
    terms = [_on_segment(a, b, px, py, orientation(a, b, px, py)) for a, b in _edges(corners)]
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out


def contains(px: Column, py: Column, corners: Sequence[Corner]) -> Column:
    """True when the point lies strictly inside the ring; false when any input is null."""
    on_edge = None
    crossings = None
    for a, b in _edges(corners):
        (ax, ay), (bx, by) = a, b
        c = orientation(a, b, px, py)
        on = _on_segment(a, b, px, py, c)
        crossed = ((ay > py) != (by > py)) & ((c > 0) == (by > ay))
        on_edge = on if on_edge is None else on_edge | on
        bit = crossed.cast("int")
        crossings = bit if crossings is None else crossings + bit
    return F.coalesce(~on_edge & (crossings % 2 == 1), F.lit(False))


def signed_area(corners: Sequence[Corner]) -> Column:
    """Shoelace area of the ring, positive when counter-clockwise.

    Coordinates are taken relative to the first corner, which keeps the
    products small and the result accurate for small rings far from the origin.
    """
    x0, y0 = corners[0]
    rel = [(x - x0, y - y0) for x, y in corners]
    total = None
    for (ax, ay), (bx, by) in _edges(rel):
        term = ax * by - bx * ay
        total = term if total is None else total + term
    return total / 2


def turn_signs(corners: Sequence[Corner]) -> list[Column]:
    """Signs (-1, 0, 1) of the turn at each corner: (c - a) x ... of consecutive edges, exact."""
    n = len(corners)
    return [orientation(corners[i - 1], corners[i], *corners[(i + 1) % n]) for i in range(n)]


def is_convex(corners: Sequence[Corner]) -> Column:
    """True when all turns are nonzero and of one sign."""
    turns = turn_signs(corners)
    pos = None
    neg = None
    for t in turns:
        p, q = t > 0, t < 0
        pos = p if pos is None else pos & p
        neg = q if neg is None else neg & q
    return pos | neg


def bbox(corners: Sequence[Corner]) -> dict[str, Column]:
    xs = [x for x, _ in corners]
    ys = [y for _, y in corners]
    return {
        "min_lon": F.least(*xs),
        "min_lat": F.least(*ys),
        "max_lon": F.greatest(*xs),
        "max_lat": F.greatest(*ys),
    }


def side_of_line(a: Corner, b: Corner, p: Corner) -> Column:
    """Sign (-1, 0, 1) of the cross product: 1 when ``p`` is left of the line a -> b."""
    return orientation(a, b, p[0], p[1])


def interior_point(corners: Sequence[Corner]) -> Corner:
    """A point inside a quadrilateral ring ``(c0, c1, c2, c3)``.

    The midpoint of the diagonal c0-c2 when c1 and c3 lie strictly on opposite
    sides of it, else the midpoint of the diagonal c1-c3.
    """
    c0, c1, c2, c3 = corners
    s1 = side_of_line(c0, c2, c1)
    s3 = side_of_line(c0, c2, c3)
    split = ((s1 > 0) & (s3 < 0)) | ((s1 < 0) & (s3 > 0))
    x = F.when(split, (c0[0] + c2[0]) / 2).otherwise((c1[0] + c3[0]) / 2)
    y = F.when(split, (c0[1] + c2[1]) / 2).otherwise((c1[1] + c3[1]) / 2)
    return x, y


def wkt_number(v: Column) -> Column:
    """A plain decimal rounded to 9 places with trailing zeros and dot removed.

    The decimal cast always prints nine places, so trimming zeros and then the
    dot never touches the integer part.
    """
    s = v.cast("decimal(24,9)").cast("string")
    return F.rtrim(F.rtrim(s, F.lit("0")), F.lit("."))


def wkt_point(x: Column, y: Column) -> Column:
    return F.when(x.isNotNull() & y.isNotNull(),
                  F.concat(F.lit("POINT ("), wkt_number(x), F.lit(" "), wkt_number(y), F.lit(")")))


def wkt_polygon(corners: Sequence[Corner]) -> Column:
    """``POLYGON ((x y, ...))`` through the corners and back to the first."""
    pts = list(corners) + [corners[0]]
    parts = []
    for i, (x, y) in enumerate(pts):
        if i:
            parts.append(F.lit(", "))
        parts.extend([wkt_number(x), F.lit(" "), wkt_number(y)])
    return F.concat(F.lit("POLYGON (("), *parts, F.lit("))"))
