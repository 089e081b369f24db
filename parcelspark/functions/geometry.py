"""Planar measures of polygon geometries as built-in Spark expressions.

Geometries are nested arrays (see :mod:`parcelspark.functions.wkt`).  Sums
run over ring vertices with ``aggregate``; coordinates are shifted to a
local origin (the geometry's first vertex) before products are formed,
since state-plane northings are near 1.6 million feet.

Edges hold whole numbers: coordinates times ``GRID``.  Eight decimal places of
the written text are then exact, and so is the middle between two vertices.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole steps in one unit of a coordinate: eight decimal places, halved once.
GRID = 2e8


def vertices(geom: Column) -> Column:
    """All vertices of all rings and parts."""
    return F.flatten(F.flatten(geom))


def envelope(geom: Column) -> Column:
    """``struct<xmin, xmax, ymin, ymax>`` over all vertices."""
    vs = vertices(geom)
    xs = F.transform(vs, lambda v: v["x"])
    ys = F.transform(vs, lambda v: v["y"])
    return F.struct(F.array_min(xs).alias("xmin"), F.array_max(xs).alias("xmax"),
                    F.array_min(ys).alias("ymin"), F.array_max(ys).alias("ymax"))


def _ring_sums(r: Column, ox: Column, oy: Column) -> Column:
    """struct(a2, cx, cy): twice the signed area and the first moments (times 6)
    of one ring, in coordinates relative to (ox, oy)."""
    def step(acc, i):
        x1 = r[i]["x"] - ox
        y1 = r[i]["y"] - oy
        x2 = r[i + 1]["x"] - ox
        y2 = r[i + 1]["y"] - oy
        c = x1 * y2 - x2 * y1
        return F.struct((acc["a2"] + c).alias("a2"), (acc["cx"] + (x1 + x2) * c).alias("cx"),
                        (acc["cy"] + (y1 + y2) * c).alias("cy"))
    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("cx"), F.lit(0.0).alias("cy"))
    return F.aggregate(F.sequence(F.lit(0), F.size(r) - 2), zero, step)


def _moments(geom: Column) -> Column:
    """struct(a2, cx, cy, ox, oy): oriented totals with shells positive and
    holes negative whatever their winding."""
    ox = geom[0][0][0]["x"]
    oy = geom[0][0][0]["y"]

    # Ring sums are computed once per ring, then signed in a second pass
    # (lambda variables are cheap to reference; nested expressions are not).
    raw = F.flatten(F.transform(geom, lambda p: F.transform(
        p, lambda r, i: F.struct(_ring_sums(r, ox, oy).alias("s"), i.alias("i")))))

    def signed(z):
        s = z["s"]
        sign = F.when(s["a2"] < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
        sign = F.when(z["i"] == 0, sign).otherwise(-sign)
        return F.struct((s["a2"] * sign).alias("a2"), (s["cx"] * sign).alias("cx"),
                        (s["cy"] * sign).alias("cy"))

    per_ring = F.transform(raw, signed)
    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("cx"), F.lit(0.0).alias("cy"))
    tot = F.aggregate(per_ring, zero, lambda acc, s: F.struct(
        (acc["a2"] + s["a2"]).alias("a2"), (acc["cx"] + s["cx"]).alias("cx"),
        (acc["cy"] + s["cy"]).alias("cy")))
    return F.struct(tot["a2"].alias("a2"), tot["cx"].alias("cx"), tot["cy"].alias("cy"),
                    ox.alias("ox"), oy.alias("oy"))


def area_centroid(geom: Column) -> Column:
    """``struct<area, cx, cy>``; the centroid is NULL for zero area."""
    def finish(m):
        a2 = m["a2"]
        nonzero = a2 != 0
        return F.struct((a2 / 2.0).alias("area"),
                        F.when(nonzero, m["ox"] + m["cx"] / (3.0 * a2)).alias("cx"),
                        F.when(nonzero, m["oy"] + m["cy"] / (3.0 * a2)).alias("cy"))
    return F.transform(F.array(_moments(geom)), finish)[0]


def area(geom: Column) -> Column:
    """Planar area: shells add, holes subtract, parts add, winding ignored."""
    return _moments(geom)["a2"] / 2.0


def with_area_and_centroid(df, geom_col: str = "geom", area_col: str = "area",
                           cx_col: str = "centroid_x", cy_col: str = "centroid_y"):
    """Add area and the area-weighted centroid (NULL for zero area)."""
    m = "_moments"
    df = df.withColumn(m, _moments(F.col(geom_col)))
    a2 = F.col(m)["a2"]
    nonzero = a2 != 0
    return (df.withColumn(area_col, a2 / 2.0)
            .withColumn(cx_col, F.when(nonzero, F.col(m)["ox"] + F.col(m)["cx"] / (3.0 * a2)))
            .withColumn(cy_col, F.when(nonzero, F.col(m)["oy"] + F.col(m)["cy"] / (3.0 * a2)))
            .drop(m))


def narrowest_sides(geom: str) -> Column:
    """``struct<width, length>`` of the narrowest strip that holds the geometry in
    column ``geom``: its width, and the extent along it.

    One border of that strip runs along an edge of the convex hull.  The hull's lower
    and upper chains take the points from left to right; each new point removes the
    chain's last points as long as they would dent it.
    """
    points = (f"array_distinct(transform(flatten(flatten({geom})), v -> named_struct("
              f"'x', v.x - {geom}[0][0][0].x, 'y', v.y - {geom}[0][0][0].y)))")

    def chain(sign):
        keep = (f"coalesce(array_max(filter(sequence(0, size(s) - 1), i -> i > 0 AND {sign} * ((s[i].x - s[i - 1].x) * (p.y - s[i - 1].y)"
                " - (s[i].y - s[i - 1].y) * (p.x - s[i - 1].x)) > 0)), 0) + 1")
        return (f"aggregate(slice(ps, 2, size(ps)), slice(ps, 1, 1), (s, p) -> concat(slice(s, 1, {keep}), array(p)),"
                " s -> transform(sequence(0, greatest(size(s) - 2, 0)), i -> named_struct('a', s[i], 'b', s[least(i + 1, size(s) - 1)])))")
    strip = ("transform(array(sqrt(pow(e.b.x - e.a.x, 2) + pow(e.b.y - e.a.y, 2))), d -> named_struct("
             "'width', coalesce(array_max(transform(ps, p -> abs((e.b.x - e.a.x) * (p.y - e.a.y) - (e.b.y - e.a.y) * (p.x - e.a.x)))) / nullif(d, 0), 0D),"
             " 'length', coalesce((array_max(transform(ps, p -> (e.b.x - e.a.x) * p.x + (e.b.y - e.a.y) * p.y))"
             " - array_min(transform(ps, p -> (e.b.x - e.a.x) * p.x + (e.b.y - e.a.y) * p.y))) / nullif(d, 0), 0D)))[0]")
    return F.expr(f"transform(array(array_sort({points})), ps -> array_min(transform(concat({chain(1)}, {chain(-1)}), e -> {strip})))[0]")


def let(value: Column, fn) -> Column:
    """Bind ``value`` once and use it in ``fn`` (evaluated a single time)."""
    return F.transform(F.array(value), fn)[0]


def edges(geom: Column) -> Column:
    """All ring edges, ``array<struct<a, b>>`` with ends ``struct<y, x>`` on the
    grid; ``a`` is the lower end, or the left one of a level edge.

    An edge that two parts of a geometry share lies inside their union and is
    left out.
    """
    def on_grid(v):
        return F.struct((F.rint(v["y"] * (GRID / 2)) * 2).alias("y"), (F.rint(v["x"] * (GRID / 2)) * 2).alias("x"))

    rings = F.transform(F.flatten(geom), lambda r: F.transform(r, on_grid))
    every = F.flatten(F.transform(rings, lambda r: F.transform(
        F.sequence(F.lit(0), F.size(r) - 2),
        lambda i: F.struct(F.least(r[i], r[i + 1]).alias("a"), F.greatest(r[i], r[i + 1]).alias("b")))))
    return let(every, lambda es: F.when(F.size(geom) == 1, es).otherwise(
        F.filter(es, lambda e: F.size(F.filter(es, lambda f: f == e)) % 2 == 1)))
