"""Parsing of coordinate text such as ``"121.36,31.10"`` into typed points.

A location text is valid when, after trimming white space and one enclosing
pair of parentheses, it holds two plain decimals (optional sign, no exponent)
joined by one ASCII comma, with spaces allowed around the comma, and the two
numbers are a longitude in [-180, 180] and a latitude in [-90, 90].

Invalid texts yield null numbers and a reason:

* ``missing`` -- the text is null or empty after trimming,
* ``range``   -- two numbers parse but one is out of range,
* ``format``  -- anything else (one or three tokens, other separators, NaN, words).

The shape test is one regular expression over the raw text (the optional
parentheses are an alternation), and the two numbers are extracted by two
more; :func:`with_parsed` evaluates them in one projection and derives the
outputs in the next, so generated code stays small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SP = r"[\s\p{Z}]"
_NUM = r"[+-]?[0-9]+(?:\.[0-9]+)?"
_PAIR = rf"{_NUM}{_SP}*,{_SP}*{_NUM}"
# The whole valid shape: optional outer white space around "a,b" or "(a,b)".
SHAPE = rf"^{_SP}*(?:\({_PAIR}\)|{_PAIR}){_SP}*$"
# Blank text (empty after trimming white space).
BLANK = rf"^{_SP}*$"
# In a text of valid shape: the first number, and the number after the comma.
FIRST = rf"({_NUM})"
SECOND = rf",{_SP}*({_NUM})"

REASON_MISSING = "missing"
REASON_RANGE = "range"
REASON_FORMAT = "format"


@dataclass(frozen=True)
class ParsedPoint:
    """Columns of a parsed location: ``lon`` and ``lat`` are null unless ``reason`` is null."""

    lon: Column
    lat: Column
    reason: Column


def _raw(text: Column) -> tuple[Column, Column, Column, Column]:
    missing = text.isNull() | text.rlike(BLANK)
    shaped = text.rlike(SHAPE)
    a = F.when(shaped, F.regexp_extract(text, FIRST, 1)).try_cast("double")
    b = F.when(shaped, F.regexp_extract(text, SECOND, 1)).try_cast("double")
    return missing, shaped, a, b


def _finish(missing: Column, shaped: Column, a: Column, b: Column, order: str) -> ParsedPoint:
    lon, lat = (a, b) if order == "lonlat" else (b, a)
    in_range = (lon >= -180.0) & (lon <= 180.0) & (lat >= -90.0) & (lat <= 90.0)
    reason = (F.when(missing, F.lit(REASON_MISSING))
              .when(~shaped, F.lit(REASON_FORMAT))
              .when(~in_range, F.lit(REASON_RANGE)))
    ok = ~missing & shaped & in_range
    return ParsedPoint(F.when(ok, lon), F.when(ok, lat), reason)


def _check_order(order: str) -> None:
    if order not in ("lonlat", "latlon"):
        raise ValueError(f"order must be 'lonlat' or 'latlon', not {order!r}")


def parse_location(text: Column, order: str = "lonlat") -> ParsedPoint:
    """Parse coordinate text in a single expression (prefer :func:`with_parsed` on wide jobs)."""
    _check_order(order)
    return _finish(*_raw(text), order)


def with_parsed(df: DataFrame, texts: dict[str, str], order: str = "lonlat",
                reason: bool = True, keep: list[str] | None = None) -> DataFrame:
    """Add ``{prefix}lon``, ``{prefix}lat`` (and ``{prefix}reason``) for each ``text column -> prefix``.

    ``keep`` limits the carried columns (default: all of ``df``).
    """
    _check_order(order)
    carried = list(df.columns if keep is None else keep)
    stage = []
    for col, prefix in texts.items():
        missing, shaped, a, b = _raw(F.col(col))
        stage += [missing.alias(f"_{prefix}m"), shaped.alias(f"_{prefix}s"),
                  a.alias(f"_{prefix}a"), b.alias(f"_{prefix}b")]
    staged = df.select(*carried, *stage)
    out = [F.col(c) for c in carried]
    for prefix in texts.values():
        p = _finish(F.col(f"_{prefix}m"), F.col(f"_{prefix}s"), F.col(f"_{prefix}a"), F.col(f"_{prefix}b"), order)
        out += [p.lon.alias(f"{prefix}lon"), p.lat.alias(f"{prefix}lat")]
        if reason:
            out.append(p.reason.alias(f"{prefix}reason"))
    return staged.select(*out)


def point_struct(lon: Column, lat: Column, lat_first: bool = False) -> Column:
    """A point struct, null when either coordinate is null."""
    fields = [lat.alias("lat"), lon.alias("lon")] if lat_first else [lon.alias("lon"), lat.alias("lat")]
    return F.when(lon.isNotNull() & lat.isNotNull(), F.struct(*fields))
