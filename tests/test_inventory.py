import pytest

from parcelspark.plans import inventory as inv
from parcelspark.sources.tables import read_table
from tests.compare import assert_same
from tests.conftest import data_root, sf_dir

CASES = [
    (inv.run_published_inventory, inv.PUBLISHED_INVENTORY_SQL),
    (inv.run_inventory_pages, inv.INVENTORY_PAGES_SQL),
    (inv.run_landbank_search, inv.LANDBANK_SEARCH_SQL),
    (inv.run_featured_preview, inv.FEATURED_PREVIEW_SQL),
    (inv.run_inventory_by_zip, inv.INVENTORY_BY_ZIP_SQL),
    (inv.run_inventory_status_by_neighborhood, inv.INVENTORY_STATUS_BY_NEIGHBORHOOD_SQL),
    (inv.run_property_summaries, inv.PROPERTY_SUMMARIES_SQL),
    (inv.run_property_details, inv.PROPERTY_DETAILS_SQL),
    (inv.run_inventory_without_parcel, inv.INVENTORY_WITHOUT_PARCEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, sf):
    root = sf_dir(sf)
    assert_same(job(spark, root), root, sql)


def test_pages_cover_every_published_row_once(spark):
    root = sf_dir("sf0.01")
    pages = inv.run_inventory_pages(spark, root)
    published = read_table(spark, root, "inventory").filter("published = 'Yes'")
    assert pages.count() == published.count() == pages.select("id").distinct().count()
    positions = sorted(r[0] for r in pages.select("position").collect())
    assert positions == list(range(1, len(positions) + 1))


def test_small_page_size_and_later_pages(spark):
    root = sf_dir("sf0.01")
    df = read_table(spark, root, "inventory")
    pages = inv.inventory_pages(df, page_size=7).orderBy("position").collect()
    assert all(r.page == (r.position - 1) // 7 + 1 for r in pages)
    from parcelspark.operators.search import PUBLIC_SORT, page_results
    third = page_results(inv.published(df), PUBLIC_SORT, page=3, limit=7).orderBy("position").collect()
    assert [r.id for r in third] == [r.id for r in pages if r.page == 3]


def test_quantiles_within_rank_bound(spark):
    root = sf_dir("sf0.01")
    df = read_table(spark, root, "inventory")
    got = {r.postalCode: r for r in inv.asking_price_quantiles(df).collect()}
    rows = df.filter("published = 'Yes' AND askingPrice IS NOT NULL").select("postalCode", "askingPrice").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.postalCode, []).append(r.askingPrice)
    assert set(groups) == set(got)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].priced == n
        for q, v in ((0.5, got[key].median_price), (0.9, got[key].p90_price)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (key, q, v)


def test_unknown_criterion_raises(spark):
    from parcelspark.operators.search import filter_all_criteria
    df = read_table(spark, sf_dir("sf0.001"), "inventory")
    with pytest.raises(ValueError):
        filter_all_criteria(df, [{"name": "nope", "value": "x"}])
    with pytest.raises(ValueError):
        filter_all_criteria(df, [{"name": "published", "value": "x", "operator": "LIKE"}])
