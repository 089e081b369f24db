"""Comparable prices against a search through all pairs."""

import random

import pytest

from parcelspark.operators.nearest import nearest_items
from parcelspark.plans.comparables import comparable_prices
from parcelspark.sources.tables import read_table
from tests import exact_geometry as ref
from tests.conftest import sf_dir


def _nearest(places, others, k):
    """The k nearest of ``others`` (item -> places), as (distance, item)."""
    found = []
    for item, theirs in others.items():
        feet = [((x - u) ** 2 + (y - v) ** 2) ** 0.5 for x, y in places for u, v in theirs]
        if feet:
            found.append((int(min(feet) + 0.5), item))
    return sorted(found)[:k]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_comparables_equal_all_pairs(spark, sf):
    inventory, parcels, prices = (read_table(spark, sf_dir(sf), t) for t in ("inventory", "parcels", "approved_prices"))
    places = {}
    for p in parcels.collect():
        status, _, parts = ref.parse(p.geom_wkt)
        center = ref.area_centroid(parts)[1:] if status == "ok" else (None, None)
        if center[0] is not None:
            places.setdefault(p.parcel_c, set()).add(tuple(map(float, center)))
    approved = {p.property_id: p.approved_price for p in prices.collect() if p.approved_price is not None}
    rows = [r for r in inventory.collect() if r.propertyClass is not None and r.parcelNumber is not None]
    expected = set()
    for kind in {r.propertyClass for r in rows}:
        others = {r.id: places.get(r.parcelNumber, ()) for r in rows if r.propertyClass == kind and r.id in approved}
        for r in rows:
            if r.propertyClass == kind and r.currentStatus == "Available" and r.id not in approved:
                for rank, (feet, item) in enumerate(_nearest(places.get(r.parcelNumber, ()), others, 5), 1):
                    expected.add((r.id, rank, item, feet, approved[item]))
    got = [tuple(r) for r in comparable_prices(inventory, parcels, prices).collect()]
    assert expected and len(got) == len(set(got)) and set(got) == expected


def test_nearest_items_in_clusters_and_far_away(spark):
    """Made-up places: dense clusters, lone items, many items at one place, several places
    for one item, negative coordinates, and a group with fewer items than asked for."""
    rng = random.Random(5)
    items = [(i, "a", round(rng.gauss(x, s), 1), round(rng.gauss(y, s), 1))
             for i, (x, y, s) in enumerate([(0, 0, 30)] * 40 + [(90000, -70000, 900)] * 40 + [(-4e6, 3e6, 5)] * 9)]
    items += [(200 + i, "a", 1000.0, 1000.0) for i in range(30)] + [(7, "a", 50000.0, 0.0), (900, "b", 5.0, 5.0), (901, "b", 8e8, 0.0)]
    points = [(f"q{i}", g, rng.uniform(-1, 1) * 10 ** rng.randint(1, 7), rng.uniform(-1, 1) * 10 ** rng.randint(1, 7))
              for i in range(60) for g in ("a", "b", "none")] + [("q0", "a", 1000.0, 1001.0)]
    got = {}
    for r in nearest_items(spark.createDataFrame(points, "query string, group string, x double, y double"),
                           spark.createDataFrame(items, "item long, group string, x double, y double"), 5, cell=50.0).collect():
        got.setdefault((r.query, r.group), {})[r["rank"]] = (r.distance, r.item)
    for query, group in {p[:2] for p in points}:
        others = {}
        for item, g, x, y in items:
            if g == group:
                others.setdefault(item, []).append((x, y))
        want = _nearest([p[2:] for p in points if p[:2] == (query, group)], others, 5)
        assert got.get((query, group), {}) == dict(enumerate(want, 1))
