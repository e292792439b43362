"""Pieces of plain SQL (DuckDB dialect) that state what the jobs compute.

The jobs' reference SQL is assembled from these pieces.  It is written for
clarity, not speed: containment is tested by brute force over every grid whose
bounding box holds the point, with no geohash cells, so it checks the cell
index independently.  Views named like the tables (``poi_info``,
``grid_info``, ``poi_points``, ``grid_shapes``) are expected.
"""

from __future__ import annotations

PAIR_RE = r"^([+-]?[0-9]+(?:\.[0-9]+)?)[\s\p{Z}]*,[\s\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?)$"
EDGE_RE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def trimmed(t: str) -> str:
    return f"regexp_replace({t}, '{EDGE_RE}', '', 'g')"


def body(t: str) -> str:
    tr = trimmed(t)
    return (f"(CASE WHEN starts_with({tr}, '(') AND ends_with({tr}, ')') "
            f"THEN substr({tr}, 2, length({tr}) - 2) ELSE {tr} END)")


def reason(t: str) -> str:
    b = body(t)
    first = f"TRY_CAST(regexp_extract({b}, '{PAIR_RE}', 1) AS DOUBLE)"
    second = f"TRY_CAST(regexp_extract({b}, '{PAIR_RE}', 2) AS DOUBLE)"
    return (f"(CASE WHEN {t} IS NULL OR length({trimmed(t)}) = 0 THEN 'missing' "
            f"WHEN NOT regexp_matches({b}, '{PAIR_RE}') THEN 'format' "
            f"WHEN NOT ({first} BETWEEN -180 AND 180 AND {second} BETWEEN -90 AND 90) THEN 'range' END)")


def lon(t: str) -> str:
    return f"(CASE WHEN {reason(t)} IS NULL THEN TRY_CAST(regexp_extract({body(t)}, '{PAIR_RE}', 1) AS DOUBLE) END)"


def lat(t: str) -> str:
    return f"(CASE WHEN {reason(t)} IS NULL THEN TRY_CAST(regexp_extract({body(t)}, '{PAIR_RE}', 2) AS DOUBLE) END)"


def dec(x: str) -> str:
    """The exact decimal value of a coordinate, from its shortest decimal text."""
    return f"CAST(CAST({x} AS VARCHAR) AS DECIMAL(17,14))"


def cross(a: tuple[str, str], b: tuple[str, str], px: str, py: str) -> str:
    """(b - a) x (p - a), computed exactly on the decimal values."""
    (ax, ay), (bx, by) = a, b
    return (f"(({dec(bx)} - {dec(ax)}) * ({dec(py)} - {dec(ay)}) "
            f"- ({dec(by)} - {dec(ay)}) * ({dec(px)} - {dec(ax)}))")


def contains(px: str, py: str, corners: list[tuple[str, str]]) -> str:
    """Strict point-in-quadrilateral test, the same crossing rule as the jobs, in exact decimals."""
    on_terms, cross_terms = [], []
    n = len(corners)
    for i in range(n):
        (ax, ay), (bx, by) = corners[i], corners[(i + 1) % n]
        c = cross(corners[i], corners[(i + 1) % n], px, py)
        on_terms.append(f"({c} = 0 AND {px} BETWEEN least({ax}, {bx}) AND greatest({ax}, {bx}) "
                        f"AND {py} BETWEEN least({ay}, {by}) AND greatest({ay}, {by}))")
        cross_terms.append(f"(CASE WHEN (({ay} > {py}) <> ({by} > {py})) AND (({c} > 0) = ({by} > {ay})) "
                           f"THEN 1 ELSE 0 END)")
    return f"(NOT ({' OR '.join(on_terms)}) AND ({' + '.join(cross_terms)}) % 2 = 1)"


def on_boundary(px: str, py: str, corners: list[tuple[str, str]]) -> str:
    terms = []
    n = len(corners)
    for i in range(n):
        (ax, ay), (bx, by) = corners[i], corners[(i + 1) % n]
        c = cross(corners[i], corners[(i + 1) % n], px, py)
        terms.append(f"({c} = 0 AND {px} BETWEEN least({ax}, {bx}) AND greatest({ax}, {bx}) "
                     f"AND {py} BETWEEN least({ay}, {by}) AND greatest({ay}, {by}))")
    return "(" + " OR ".join(terms) + ")"


CORNERS = [("g.x0", "g.y0"), ("g.x1", "g.y1"), ("g.x2", "g.y2"), ("g.x3", "g.y3")]

# Raw grids as polygons: corners parsed from text, null unless all four are valid.
RAW_GRIDS_CTE = f"""
raw_g AS (
  SELECT grid_code, district_code,
         {lon('left_down')} AS lx0, {lat('left_down')} AS ly0,
         {lon('right_down')} AS lx1, {lat('right_down')} AS ly1,
         {lon('right_up')} AS lx2, {lat('right_up')} AS ly2,
         {lon('left_up')} AS lx3, {lat('left_up')} AS ly3,
         {lon('center')} AS cx, {lat('center')} AS cy
  FROM grid_info
), grids AS (
  SELECT grid_code, district_code, cx, cy,
         lx0 AS x0, ly0 AS y0, lx1 AS x1, ly1 AS y1, lx2 AS x2, ly2 AS y2, lx3 AS x3, ly3 AS y3,
         least(lx0, lx1, lx2, lx3) AS min_x, greatest(lx0, lx1, lx2, lx3) AS max_x,
         least(ly0, ly1, ly2, ly3) AS min_y, greatest(ly0, ly1, ly2, ly3) AS max_y
  FROM raw_g
  WHERE lx0 IS NOT NULL AND lx1 IS NOT NULL AND lx2 IS NOT NULL AND lx3 IS NOT NULL
)"""

# Typed grids as polygons (x = lon, y = lat), corners down_left, down_right, up_right, up_left.
TYPED_GRIDS_CTE = """
grids AS (
  SELECT grid_code, district_code, center.lon AS cx, center.lat AS cy,
         down_left.lon AS x0, down_left.lat AS y0, down_right.lon AS x1, down_right.lat AS y1,
         up_right.lon AS x2, up_right.lat AS y2, up_left.lon AS x3, up_left.lat AS y3,
         least(down_left.lon, down_right.lon, up_right.lon, up_left.lon) AS min_x,
         greatest(down_left.lon, down_right.lon, up_right.lon, up_left.lon) AS max_x,
         least(down_left.lat, down_right.lat, up_right.lat, up_left.lat) AS min_y,
         greatest(down_left.lat, down_right.lat, up_right.lat, up_left.lat) AS max_y
  FROM grid_shapes
  WHERE down_left.lon IS NOT NULL AND down_left.lat IS NOT NULL AND down_right.lon IS NOT NULL
    AND down_right.lat IS NOT NULL AND up_right.lon IS NOT NULL AND up_right.lat IS NOT NULL
    AND up_left.lon IS NOT NULL AND up_left.lat IS NOT NULL
)"""


def pairs_cte(points: str, name: str = "hits") -> str:
    """Containing (point, grid) pairs for a points CTE with columns ``rid, px, py``."""
    return f"""
{name} AS (
  SELECT p.rid, g.grid_code, g.district_code
  FROM {points} p JOIN grids g
    ON p.px BETWEEN g.min_x AND g.max_x AND p.py BETWEEN g.min_y AND g.max_y
  WHERE {contains('p.px', 'p.py', CORNERS)}
)"""


def geohash_sql(px: str, py: str, bits: int) -> str:
    """Geohash text of a point at ``bits`` bits, by explicit bit interleaving."""
    nx, ny = (bits + 1) // 2, bits // 2
    ix = f"least(CAST(floor(({px} + 180) / 360 * {float(1 << nx)}) AS BIGINT), {(1 << nx) - 1})"
    iy = (f"least(CAST(floor(({py} + 90) / 180 * {float(1 << ny)}) AS BIGINT), {(1 << ny) - 1})"
          if ny else "0")
    chars = (bits + 4) // 5
    total = 5 * chars
    # bit k (0 = most significant) of the interleaved, zero-padded code
    terms = []
    for k in range(total):
        if k >= bits:
            continue
        axis, pos = ("x", nx - 1 - k // 2) if k % 2 == 0 else ("y", ny - 1 - k // 2)
        src = ix if axis == "x" else iy
        terms.append(f"((({src} >> {pos}) & 1) << {total - 1 - k})")
    code = "(" + " + ".join(terms) + ")"
    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"
    parts = [f"substr('{alphabet}', CAST((({code}) >> {5 * (chars - 1 - i)}) & 31 AS INTEGER) + 1, 1)"
             for i in range(chars)]
    return f"(CASE WHEN {px} IS NOT NULL AND {py} IS NOT NULL THEN concat({', '.join(parts)}) END)"


# The raw store columns in table order.
POI_COLUMNS = ["poi_id", "name", "city_code", "city_name", "address", "brand_id", "store_type_id", "location",
               "status", "create_time", "update_time", "state", "on_date", "off_date", "district_code"]


def current_cte(name: str = "cur", columns: list[str] | None = None) -> str:
    """Current store versions: greatest update_time per poi_id, ties broken by the row's values.

    ``columns`` keeps only poi_id, update_time and those columns, and breaks
    ties on the kept columns in table order.
    """
    kept = [c for c in POI_COLUMNS if columns is None or c in ("poi_id", "update_time") or c in columns]
    ties = ", ".join(f"{c} DESC NULLS LAST" for c in kept if c not in ("poi_id", "update_time"))
    return f"""
{name} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT {", ".join(kept)}, row_number() OVER (PARTITION BY poi_id ORDER BY update_time DESC,
      {ties}) AS rn
    FROM poi_info) WHERE rn = 1
)"""


def assigned_cte(source: str, name: str = "assigned") -> str:
    """``source`` rows (raw store columns) with ``grid_code``: smallest containing code or null."""
    return f"""
{name}_pts AS (
  SELECT row_number() OVER () AS rid, s.*, {lon('s.location')} AS px, {lat('s.location')} AS py
  FROM {source} s
), {pairs_cte(name + '_pts', name + '_hits')},
{name}_best AS (
  SELECT rid, min(grid_code) AS grid_code FROM {name}_hits GROUP BY rid
), {name} AS (
  SELECT p.*, b.grid_code, g.district_code AS grid_district
  FROM {name}_pts p LEFT JOIN {name}_best b USING (rid) LEFT JOIN grids g ON g.grid_code = b.grid_code
)"""
