"""Ordered rings and outline text, the per-group helpers of the outline job.

Spark finds the boundary of each district and which segments form a ring; this
module puts the segments of one ring in order, and lists the rings of one
district in a MULTIPOLYGON text, holes with the smallest outer ring around them.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle

# Ship this module's code with the function to the Python workers, so they do
# not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _num(v: float) -> str:
    s = f"{round(v, 9):.9f}".rstrip("0").rstrip(".")
    return "0" if s in ("-0", "") else s


def ordered_ring(segments: pd.DataFrame) -> pd.DataFrame:
    """The corners of one ring in order, from segments that name the ``next`` one."""
    at = {name: i for i, name in enumerate(segments.segment)}
    follows = [at.get(name) for name in segments.next]
    order, seen, i = [], set(), at[segments.segment.min()]
    while i is not None and i not in seen:
        order.append(i)
        seen.add(i)
        i = follows[i]
    return pd.DataFrame({"district_code": [segments.district_code.iloc[0]],
                         "x": [segments.x1.to_numpy()[order]], "y": [segments.y1.to_numpy()[order]]})


def _ring_area(ring) -> float:
    return sum(ring[i][0] * ring[(i + 1) % len(ring)][1] - ring[(i + 1) % len(ring)][0] * ring[i][1]
               for i in range(len(ring))) / 2


def _point_in_ring(pt, ring) -> bool:
    x, y = pt
    inside = False
    for i in range(len(ring)):
        (ax, ay), (bx, by) = ring[i], ring[(i + 1) % len(ring)]
        if (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
            inside = not inside
    return inside


def _ring_text(ring) -> str:
    return "(" + ", ".join(f"{_num(x)} {_num(y)}" for x, y in ring + [ring[0]]) + ")"


def outline(found: pd.DataFrame) -> pd.DataFrame:
    """One district's outline text from its ordered rings."""
    rings = [list(zip(x.tolist(), y.tolist(), strict=True)) for x, y in zip(found.x, found.y, strict=True)]
    shells = sorted((r for r in rings if _ring_area(r) > 0), key=_ring_area)
    polygons = {id(r): [r] for r in shells}
    for hole in (r for r in rings if _ring_area(r) <= 0):
        owner = next((r for r in shells if _point_in_ring(hole[0], r)), None)
        if owner is not None:
            polygons[id(owner)].append(hole)
    text = ", ".join("(" + ", ".join(_ring_text(r) for r in parts) + ")" for parts in polygons.values())
    return pd.DataFrame({"district_code": [found.district_code.iloc[0]], "n_rings": [len(rings)],
                         "outline": [f"MULTIPOLYGON ({text})"]})
