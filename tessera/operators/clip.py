"""Exact intersection areas of simple quadrilaterals (either winding, concave allowed), whole arrays at a time.

Each quadrilateral is split along an interior diagonal into two triangles;
the intersection area is the sum over the four triangle pairs of the area of
their convex intersection, found by clipping one triangle at each side of the
other.  This is the helper behind the overlap job; Spark finds the candidate pairs.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Ship this module's code with the function to the Python workers, so they do
# not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _cross(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a[..., 0] * b[..., 1] - a[..., 1] * b[..., 0]


def _signed_areas(polygons: np.ndarray) -> np.ndarray:
    spokes = polygons - polygons[:, :1]
    return _cross(spokes[:, 1:-1], spokes[:, 2:]).sum(axis=1) / 2


def triangles(quads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two arrays of counter-clockwise triangles that together cover the (n, 4, 2) ``quads``."""
    axis = quads[:, 2] - quads[:, 0]
    outside = _cross(axis, quads[:, 1] - quads[:, 0]) * _cross(axis, quads[:, 3] - quads[:, 0]) >= 0
    quads = np.where(outside[:, None, None], np.roll(quads, -1, axis=1), quads)
    halves = []
    for corners in ([0, 1, 2], [0, 2, 3]):
        half = quads[:, corners]
        halves.append(np.where((_signed_areas(half) < 0)[:, None, None], half[:, ::-1], half))
    return tuple(halves)


def _cut(polygons: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The part of each convex polygon left of the line from ``start`` to ``end``; unused places repeat its first corner."""
    side = _cross((end - start)[:, None], polygons - start[:, None])
    following, after = np.roll(polygons, -1, axis=1), np.roll(side, -1, axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        crossing = polygons + (side / (side - after))[..., None] * (following - polygons)
    found = np.stack([polygons, crossing], axis=2).reshape(len(polygons), -1, 2)
    kept = np.stack([side >= 0, (side >= 0) != (after >= 0)], axis=2).reshape(len(polygons), -1)
    order = np.argsort(~kept, axis=1, kind="stable")[:, : polygons.shape[1] + 1]
    out = np.take_along_axis(found, order[..., None], axis=1)
    out = np.where(np.take_along_axis(kept, order, axis=1)[..., None], out, out[:, :1])
    return np.where(kept.any(axis=1)[:, None, None], out, 0.0)


def overlap_areas(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Area of the region each quadrilateral of ``a`` shares with its partner in ``b``; both are (n, 4, 2) arrays."""
    total = np.zeros(len(a))
    for one in triangles(a):
        for other in triangles(b):
            shared = one
            for i in range(3):
                shared = _cut(shared, other[:, i], other[:, (i + 1) % 3])
            total += np.abs(_signed_areas(shared))
    return total


def overlap_area_series(*cols: pd.Series) -> pd.Series:
    """``overlap_areas`` of 16 coordinate series (a's x0, y0 .. y3, then b's)."""
    data = np.column_stack([c.to_numpy(dtype=float) for c in cols]).reshape(-1, 2, 4, 2)
    return pd.Series(overlap_areas(data[:, 0], data[:, 1]))
