"""The area that two polygon geometries share, as a built-in Spark expression.

At any height, a shape is a sum of its edges: a point is counted once for each edge
to its right, plus for the shape's right borders and minus for its left ones.  The
area common to two shapes is then a sum over pairs of their edges: the integral, over
the heights both edges span, of the smaller of their two x.  No outline has to be
clipped, and holes, parts and ring directions need no cases of their own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def borders(geom: str) -> Column:
    """The edges of column ``geom`` that are not level, each from its lower end (x0, y0)
    to its upper end (x1, y1), with s = 1 for right borders and -1 for left ones."""
    turn = ("aggregate(sequence(0, size(r) - 2), 0D, (t, k) -> t + (r[k].x - r[0].x) * (r[k + 1].y - r[0].y)"
            " - (r[k + 1].x - r[0].x) * (r[k].y - r[0].y))")
    edge = ("CASE WHEN r[k + 1].y > r[k].y"
            " THEN named_struct('x0', r[k].x, 'y0', r[k].y, 'x1', r[k + 1].x, 'y1', r[k + 1].y, 's', s)"
            " ELSE named_struct('x0', r[k + 1].x, 'y0', r[k + 1].y, 'x1', r[k].x, 'y1', r[k].y, 's', -s) END")
    # Counterclockwise shells and clockwise holes have their right borders going up.
    ring = (f"transform(array(CASE WHEN ({turn} > 0) = (i = 0) THEN 1D ELSE -1D END), s -> transform("
            f"filter(sequence(0, size(r) - 2), k -> r[k].y != r[k + 1].y), k -> {edge}))[0]")
    return F.expr(f"flatten(flatten(transform({geom}, part -> transform(part, (r, i) -> {ring}))))")


def shared_area(a: str, b: str, a_env: str) -> Column:
    """The area common to two shapes given as :func:`borders`; ``a_env`` is the first one's box.

    Borders of the second shape left of that box add nothing and are left out.
    """
    near = (f"transform(filter({b}, f -> f.y0 < {a_env}.ymax AND f.y1 > {a_env}.ymin AND greatest(f.x0, f.x1) > {a_env}.xmin),"
            f" f -> named_struct('x0', f.x0 - {a_env}.xmin, 'y0', f.y0, 'x1', f.x1 - {a_env}.xmin, 'y1', f.y1, 's', f.s))")

    def x_at(e, y, shift=""):
        return f"({e}.x0{shift} + ({e}.x1 - {e}.x0) * ({y} - {e}.y0) / ({e}.y1 - {e}.y0))"
    # d is how far e lies right of f at the lower and the upper end of their common heights.
    ends = ", ".join(f"'f{i}', {x_at('f', y)}, 'd{i}', {x_at('e', y, f' - {a_env}.xmin')} - {x_at('f', y)}"
                     for i, y in enumerate(("h.lo", "h.hi")))
    smaller = ("(z.f0 + z.f1) / 2 + CASE WHEN z.d0 >= 0 AND z.d1 >= 0 THEN 0D WHEN z.d0 <= 0 AND z.d1 <= 0 THEN (z.d0 + z.d1) / 2"
               " ELSE -pow(least(z.d0, z.d1), 2) / (2 * abs(z.d0 - z.d1)) END")
    pair = (f"transform(array(named_struct('lo', greatest(e.y0, f.y0), 'hi', least(e.y1, f.y1))), h ->"
            f" (h.hi - h.lo) * transform(array(named_struct({ends})), z -> {smaller})[0])[0]")
    return F.expr(f"transform(array({near}), near -> aggregate({a}, 0D, (t, e) -> t + e.s * aggregate("
                  f"filter(near, f -> f.y0 < e.y1 AND f.y1 > e.y0), 0D, (u, f) -> u + f.s * {pair})))[0]")
