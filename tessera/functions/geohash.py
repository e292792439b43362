"""Geohash cells as integer column arithmetic.

A geohash of ``b`` bits gives longitude ``ceil(b/2)`` bits and latitude
``floor(b/2)`` bits.  The cell index along an axis is
``floor((v - lo) / (hi - lo) * 2^n)`` capped at ``2^n - 1``, so cells are
half-open (a point on a cell edge belongs to the cell whose lower bound it is)
and the last cell also takes the upper bound.  Bits interleave longitude
first, are zero-padded on the right to a multiple of five and are written
five at a time with the geohash alphabet.

Joins use the interleaved bits as a ``bigint`` key; the text form is only
rendered for output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The geohash base-32 alphabet, in digit order.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
# Digits that Spark's conv(..., 10, 32) produces, in the same digit order.
_CONV_DIGITS = "0123456789abcdefghijklmnopqrstuv"

MAX_BITS = 60


def axis_bits(bits: int) -> tuple[int, int]:
    """Bits given to longitude and latitude for a geohash of ``bits`` bits."""
    check_bits(bits)
    return (bits + 1) // 2, bits // 2


def check_bits(bits: int) -> None:
    if not isinstance(bits, int) or not 1 <= bits <= MAX_BITS:
        raise ValueError(f"geohash bits must be an integer from 1 to {MAX_BITS}, not {bits!r}")


def chars_to_bits(chars: int) -> int:
    if not isinstance(chars, int) or not 1 <= chars <= 12:
        raise ValueError(f"geohash precision must be 1 to 12 characters, not {chars!r}")
    return 5 * chars


def axis_index(value: Column, lo: float, hi: float, n: int) -> Column:
    """Cell index of ``value`` along one axis split into ``2^n`` cells."""
    if n == 0:
        return F.when(value.isNotNull(), F.lit(0).cast("bigint"))
    top = (1 << n) - 1
    raw = F.floor((value - F.lit(lo)) / F.lit(hi - lo) * F.lit(float(1 << n)))
    # least() skips nulls, so a null input is kept null explicitly.
    return F.when(value.isNotNull(), F.least(raw, F.lit(top).cast("bigint")).cast("bigint"))


def lon_index(lon: Column, bits: int) -> Column:
    nx, _ = axis_bits(bits)
    return axis_index(lon, -180.0, 180.0, nx)


def lat_index(lat: Column, bits: int) -> Column:
    _, ny = axis_bits(bits)
    return axis_index(lat, -90.0, 90.0, ny)


def _spread(v: Column, n: int) -> Column:
    """Move bit ``k`` of an ``n``-bit value to bit ``2k`` (a sum of masked shifts, linear in ``n``)."""
    out = None
    for k in range(n):
        term = F.shiftleft(v.bitwiseAND(F.lit(1 << k)), k)
        out = term if out is None else out.bitwiseOR(term)
    return out


def interleave(ix: Column, iy: Column, bits: int) -> Column:
    """The ``bits``-bit code with longitude and latitude bits interleaved, longitude first.

    Pass column references: each index is referenced once per bit.
    """
    nx, ny = axis_bits(bits)
    if ny == 0:
        return ix
    sx, sy = _spread(ix, nx), _spread(iy, ny)
    if nx == ny:
        return F.shiftleft(sx, 1).bitwiseOR(sy)
    return sx.bitwiseOR(F.shiftleft(sy, 1))


def with_cell_key(df: DataFrame, lon: str, lat: str, bits: int, out: str = "_cell") -> DataFrame:
    """Add the integer cell key of ``(lon, lat)``; the axis indexes are staged in their own projection."""
    staged = df.withColumns({"_gix": lon_index(F.col(lon), bits), "_giy": lat_index(F.col(lat), bits)})
    return staged.withColumn(out, interleave(F.col("_gix"), F.col("_giy"), bits)).drop("_gix", "_giy")


def with_geohash(df: DataFrame, lon: str, lat: str, bits: int = 30, out: str = "geohash") -> DataFrame:
    """Add the geohash text of ``(lon, lat)`` at ``bits`` bits."""
    keyed = with_cell_key(df, lon, lat, bits, "_gkey")
    return keyed.withColumn(out, key_to_text(F.col("_gkey"), bits)).drop("_gkey")


def cell_key(lon: Column, lat: Column, bits: int) -> Column:
    """Integer cell key of a point; null when either coordinate is null."""
    return interleave(lon_index(lon, bits), lat_index(lat, bits), bits)


def key_to_text(code: Column, bits: int) -> Column:
    """Render a ``bits``-bit code as geohash text (last character zero-padded)."""
    check_bits(bits)
    chars = (bits + 4) // 5
    padded = F.shiftleft(code, 5 * chars - bits)
    digits = F.conv(padded.cast("string"), 10, 32)
    return F.lpad(F.translate(F.lower(digits), _CONV_DIGITS, ALPHABET), chars, "0")


def geohash(lon: Column, lat: Column, bits: int = 30) -> Column:
    """Geohash text of a point at ``bits`` bits (30 bits = 6 characters)."""
    return key_to_text(cell_key(lon, lat, bits), bits)


def cell_bounds(ix: Column, iy: Column, bits: int) -> dict[str, Column]:
    """Bounds and middle of the cell with axis indexes ``ix`` and ``iy``."""
    nx, ny = axis_bits(bits)
    w = 360.0 / (1 << nx)
    h = 180.0 / (1 << ny)
    min_lon = F.lit(-180.0) + ix.cast("double") * F.lit(w)
    min_lat = F.lit(-90.0) + iy.cast("double") * F.lit(h)
    return {
        "min_lon": min_lon,
        "min_lat": min_lat,
        "max_lon": min_lon + F.lit(w),
        "max_lat": min_lat + F.lit(h),
        "center_lon": min_lon + F.lit(w / 2),
        "center_lat": min_lat + F.lit(h / 2),
    }
