import math

import pytest
from parcelspark.plans import parcel_geometry as pg
from parcelspark.sources.tables import read_table
from tests import exact_geometry as ref
from tests.conftest import sf_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def parcels(request, spark):
    return read_table(spark, sf_dir(request.param), "parcels")


def _by_row(df, cols):
    return sorted(df.select(*cols).collect(), key=lambda r: (r.parcel_c or "", r.geom_wkt or ""))


def test_parse_report(parcels):
    for r in pg.parse_parcel_geometry(parcels).collect():
        status, kind, parts = ref.parse(r.geom_wkt)
        assert r.status == status, r.geom_wkt
        if status == "ok":
            assert r.geometry_type == kind
            assert r.polygons == len(parts)
            assert r.rings == sum(len(p) for p in parts)
            assert r.vertices == sum(len(x) for p in parts for x in p)
        else:
            assert r.polygons is None and r.geometry_type is None


def test_envelopes_and_lot_dimensions(parcels):
    dims = {(r.parcel_c, r.geom_wkt): r for r in pg.lot_dimensions(parcels).collect()}
    for r in pg.parcel_envelopes(parcels).collect():
        status, _, parts = ref.parse(r.geom_wkt)
        d = dims[(r.parcel_c, r.geom_wkt)]
        if status != "ok":
            assert r.xmin is None and d.width is None
            continue
        x0, x1, y0, y1 = ref.envelope(parts)
        assert (r.xmin, r.xmax, r.ymin, r.ymax) == (float(x0), float(x1), float(y0), float(y1))
        dx, dy = x1 - x0, y1 - y0
        assert d.width == str(round(min(dx, dy))) and d.length == str(round(max(dx, dy)))


def test_area_and_centroid(parcels):
    for r in pg.parcel_area_check(parcels).join(
            pg.parcel_centroids(parcels), ["parcel_c", "geom_wkt"]).collect():
        status, _, parts = ref.parse(r.geom_wkt)
        if status != "ok":
            assert r.area_sqft is None and r.centroid_x is None
            continue
        a, cx, cy = ref.area_centroid(parts)
        assert r.area_sqft == pytest.approx(float(a), rel=1e-9, abs=1e-6)
        if cx is None:
            assert r.centroid_x is None
        else:
            assert r.centroid_x == pytest.approx(float(cx), abs=1e-6)
            assert r.centroid_y == pytest.approx(float(cy), abs=1e-6)


def test_lot_dimension_halves_round_to_even(spark):
    df = spark.createDataFrame([("a", "POLYGON ((0 0, 40.5 0, 40.5 41.5, 0 41.5, 0 0))"),
                                ("b", "POLYGON ((100.25 7, 102.75 7, 102.75 10.5, 100.25 10.5, 100.25 7))")],
                               "parcel_c string, geom_wkt string")
    got = {r.parcel_c: (r.width, r.length) for r in pg.lot_dimensions(df).collect()}
    assert got == {"a": ("40", "42"), "b": ("2", "4")}


def _narrowest(parts):
    """(width, extents at that width) over every line through two vertices."""
    points = [(float(x - parts[0][0][0][0]), float(y - parts[0][0][0][1])) for x, y in {v for p in parts for r in p for v in r}]
    found = []
    for i, (ax, ay) in enumerate(points):
        for bx, by in points[i + 1:]:
            d = math.hypot(bx - ax, by - ay)
            across = [((bx - ax) * y - (by - ay) * x) / d for x, y in points]
            along = [((bx - ax) * x + (by - ay) * y) / d for x, y in points]
            found.append((max(across) - min(across), max(along) - min(along)))
    least = min(found, default=(0.0, 0.0))[0]
    return least, [length for width, length in found if width <= least + 1e-6] or [0.0]


def test_true_lot_sides(parcels, spark):
    turned = []
    for k in range(12):  # a made-up lot of 40 by 100 feet, turned and moved
        c, s = math.cos(k * 0.3), math.sin(k * 0.3)
        corners = [(200000 + x * c - y * s, 1650000 + x * s + y * c) for x, y in ((0, 0), (100, 0), (100, 40), (50, 40), (0, 40), (0, 0))]
        turned.append((str(k), "POLYGON ((" + ", ".join(f"{x:.7f} {y:.7f}" for x, y in corners) + "))"))
    odd = [("flat", "POLYGON ((0 0, 3 4, 6 8, 0 0))"), ("point", "POLYGON ((1 1, 1 1, 1 1, 1 1))"), ("bad", "POLYGON ((0 0, 1 0"), ("none", None)]
    got = {r.parcel_c: (r.width_ft, r.length_ft) for r in pg.true_lot_sides(spark.createDataFrame(turned + odd, "parcel_c string, geom_wkt string")).collect()}
    assert all(got[k] == (pytest.approx(40, abs=1e-5), pytest.approx(100, abs=1e-5)) for k, _ in turned)
    assert got["flat"] == (pytest.approx(0, abs=1e-9), pytest.approx(10)) and got["point"] == (0, 0) and got["bad"] == got["none"] == (None, None)
    rows = pg.true_lot_sides(parcels).collect()
    assert len(rows) == parcels.count()
    for r in rows[:400]:
        status, _, parts = ref.parse(r.geom_wkt)
        if status != "ok":
            assert r.width_ft is None and r.length_ft is None
        elif sum(len(ring) for p in parts for ring in p) < 60:
            width, lengths = _narrowest(parts)
            assert r.width_ft == pytest.approx(width, abs=1e-6) and any(abs(r.length_ft - x) < 1e-4 for x in lengths)


def test_boundary_wkt_keeps_structure(parcels):
    for r in pg.parcel_boundary_wkt(parcels).limit(300).collect():
        status, kind, parts = ref.parse(r.geom_wkt)
        if status != "ok":
            assert r.boundary_wkt is None
            continue
        s2, k2, p2 = ref.parse(r.boundary_wkt)
        assert s2 == "ok" and k2 == kind
        assert [len(x) for p in p2 for x in p] == [len(x) for p in parts for x in p]
