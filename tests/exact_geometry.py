"""Plain-Python geometry used as an independent check of the Spark expressions.

Coordinates are read as exact fractions from the WKT text, so areas and
centroids here are exact.
"""

import re
from fractions import Fraction

NUM = r"[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?"


def parse(wkt):
    """Return (status, type, parts) with parts = [[ring, ...], ...], ring = [(x, y), ...]."""
    if wkt is None:
        return "null", None, None
    if re.fullmatch(r"(?is)\s*(MULTI)?POLYGON\s+EMPTY\s*", wkt):
        return "empty", None, None
    m = re.fullmatch(r"(?is)\s*(MULTIPOLYGON|POLYGON)\s*(.*)", wkt)
    if not m:
        return "invalid", None, None
    kind, body = m.group(1).upper(), m.group(2)
    tokens = re.findall(rf"\(|\)|,|{NUM}|\S", body)
    pos = 0

    def expect(t):
        nonlocal pos
        if pos >= len(tokens) or tokens[pos] != t:
            raise ValueError(t)
        pos += 1

    def number():
        nonlocal pos
        if pos >= len(tokens) or not re.fullmatch(NUM, tokens[pos]):
            raise ValueError("number")
        pos += 1
        return Fraction(tokens[pos - 1])

    def seq(item):
        expect("(")
        out = [item()]
        while pos < len(tokens) and tokens[pos] == ",":
            expect(",")
            out.append(item())
        expect(")")
        return out

    def point():
        return (number(), number())

    def ring():
        r = seq(point)
        if len(r) < 4 or r[0] != r[-1]:
            raise ValueError("ring")
        return r

    try:
        parts = [seq(ring)] if kind == "POLYGON" else seq(lambda: seq(ring))
        if pos != len(tokens):
            raise ValueError("trailing")
    except ValueError:
        return "invalid", None, None
    return "ok", kind, parts


def ring_sums(r):
    a2 = cx = cy = Fraction(0)
    for (x1, y1), (x2, y2) in zip(r, r[1:]):
        c = x1 * y2 - x2 * y1
        a2 += c
        cx += (x1 + x2) * c
        cy += (y1 + y2) * c
    return a2, cx, cy


def area_centroid(parts):
    a2 = cx = cy = Fraction(0)
    for part in parts:
        for i, r in enumerate(part):
            ra, rx, ry = ring_sums(r)
            s = 1 if ra >= 0 else -1
            if i > 0:
                s = -s
            a2 += s * ra
            cx += s * rx
            cy += s * ry
    if a2 == 0:
        return Fraction(0), None, None
    return a2 / 2, cx / (3 * a2), cy / (3 * a2)


def envelope(parts):
    xs = [x for p in parts for r in p for x, _ in r]
    ys = [y for p in parts for r in p for _, y in r]
    return min(xs), max(xs), min(ys), max(ys)


def edges(parts):
    return [(a, b) for p in parts for r in p for a, b in zip(r, r[1:])]


def on_segment(pt, a, b):
    (px, py), (x1, y1), (x2, y2) = pt, a, b
    if (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) != 0:
        return False
    return min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2)


def classify(pt, parts):
    """'in', 'on' or 'out' of the closed area, exactly."""
    es = edges(parts)
    if any(on_segment(pt, a, b) for a, b in es):
        return "on"
    px, py = pt
    n = 0
    for (x1, y1), (x2, y2) in es:
        if (y1 > py) != (y2 > py):
            if px < (x2 - x1) * (py - y1) / (y2 - y1) + x1:
                n += 1
    return "in" if n % 2 else "out"


def cross(ox, oy, ax, ay, bx, by):
    return (ax - ox) * (by - oy) - (ay - oy) * (bx - ox)


def split_params(a, b):
    (px, py), (qx, qy) = a
    (rx, ry), (sx, sy) = b
    dx, dy, ex, ey = qx - px, qy - py, sx - rx, sy - ry
    d = dx * ey - dy * ex
    wx, wy = rx - px, ry - py
    if d != 0:
        t = (wx * ey - wy * ex) / d
        u = (wx * dy - wy * dx) / d
        return [t] if 0 <= t <= 1 and 0 <= u <= 1 else []
    if wx * dy - wy * dx != 0:
        return []
    la2 = dx * dx + dy * dy
    if la2 == 0:
        return []
    t1 = (wx * dx + wy * dy) / la2
    t2 = ((sx - px) * dx + (sy - py) * dy) / la2
    return [t for t in (t1, t2) if 0 < t < 1]


def piece_mids(a, others):
    ts = {Fraction(0), Fraction(1)}
    for b in others:
        ts.update(split_params(a, b))
    ts = sorted(ts)
    (px, py), (qx, qy) = a
    return [(px + (qx - px) * (t0 + t1) / 2, py + (qy - py) * (t0 + t1) / 2) for t0, t1 in zip(ts, ts[1:])]


def interior_point(part):
    ys = sorted({y for _, y in part[0]})
    y = (ys[0] + ys[1]) / 2
    xs = sorted((x2 - x1) * (y - y1) / (y2 - y1) + x1
                for (x1, y1), (x2, y2) in edges([part]) if (y1 > y) != (y2 > y))
    return ((xs[0] + xs[1]) / 2, y)


def box(parts):
    return envelope(parts)


def boxes_meet(b1, b2):
    return b1[0] <= b2[1] and b2[0] <= b1[1] and b1[2] <= b2[3] and b2[2] <= b1[3]


def within(p_parts, r_parts):
    """Exact: every point of P lies in the closed area of R."""
    pb, rb = box(p_parts), box(r_parts)
    if not (rb[0] <= pb[0] and pb[1] <= rb[1] and rb[2] <= pb[2] and pb[3] <= rb[3]):
        return False
    pe, re_ = edges(p_parts), edges(r_parts)
    for a in pe:
        for m in piece_mids(a, re_):
            if classify(m, r_parts) == "out":
                return False
    for b in re_:
        for m in piece_mids(b, pe):
            if classify(m, p_parts) == "in":
                return False
    return all(classify(interior_point(part), r_parts) != "out" for part in p_parts)


def interiors_overlap(a_parts, b_parts):
    """Exact: the interiors of A and B share a point."""
    if not boxes_meet(box(a_parts), box(b_parts)):
        return False
    ae, be = edges(a_parts), edges(b_parts)
    for part in a_parts:
        if classify(interior_point(part), b_parts) == "in":
            return True
    for part in b_parts:
        if classify(interior_point(part), a_parts) == "in":
            return True
    for a in ae:
        for m in piece_mids(a, be):
            if classify(m, b_parts) == "in":
                return True
    for b in be:
        for m in piece_mids(b, ae):
            if classify(m, a_parts) == "in":
                return True
    return False


def segments_touch(a, b):
    (p, q), (r, s) = a, b
    o1, o2 = cross(*p, *q, *r), cross(*p, *q, *s)
    o3, o4 = cross(*r, *s, *p), cross(*r, *s, *q)

    def on(p0, p1, pt):
        return min(p0[0], p1[0]) <= pt[0] <= max(p0[0], p1[0]) and min(p0[1], p1[1]) <= pt[1] <= max(p0[1], p1[1])
    if ((o1 > 0 and o2 < 0) or (o1 < 0 and o2 > 0)) and ((o3 > 0 and o4 < 0) or (o3 < 0 and o4 > 0)):
        return True
    return ((o1 == 0 and on(p, q, r)) or (o2 == 0 and on(p, q, s)) or (o3 == 0 and on(r, s, p))
            or (o4 == 0 and on(r, s, q)))


def shapes_meet(a_parts, b_parts):
    """Exact: A and B share at least one point."""
    if not boxes_meet(box(a_parts), box(b_parts)):
        return False
    if any(segments_touch(a, b) for a in edges(a_parts) for b in edges(b_parts)):
        return True
    return (any(classify(p[0][0], b_parts) != "out" for p in a_parts)
            or any(classify(p[0][0], a_parts) != "out" for p in b_parts))
