"""What applicants applied for and bought before, and the parties of organization buyers."""

import datetime

import pytest

from parcelspark.operators.ordered import running_totals
from parcelspark.plans import parties
from parcelspark.sources.tables import read_table
from tests.compare import assert_same
from tests.conftest import sf_dir
from pyspark.sql import functions as F


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_history_equals_a_search_through_all_applications(spark, sf):
    applications, users, profiles, inventory = (
        read_table(spark, sf_dir(sf), t) for t in ("applications", "auth_users", "applicant_profiles", "inventory"))
    cluster = {r.user_id: r.cluster_id for r in parties.buyer_identity_clusters(users, profiles).collect()}
    won = [r.buyer_application_id for r in inventory.collect()]
    people = {}
    for a in applications.collect():
        people.setdefault(cluster.get(a.user_id, a.user_id), []).append(a)
    expected = set()
    for person, own in people.items():
        for a in own:
            earlier = [b for b in own if (b.created, b.id) < (a.created, a.id)]
            expected.add((a.id, a.user_id, person, len(earlier), sum(won.count(b.id) for b in earlier), len({b.user_id for b in earlier})))
    got = [tuple(r) for r in parties.applicant_purchase_history(applications, users, profiles, inventory).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_running_totals_of_groups_over_many_partitions(spark):
    """One group holds most rows, so it spans several partitions."""
    rows = [("big" if i % 10 else f"g{i % 70}", i, i % 4) for i in range(4000)] + [(None, 1, 5), (None, 2, 6)]
    df = spark.createDataFrame(rows, "name string, at long, value int").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = running_totals(df, "name", ["at"], {"rows": F.lit(1), "total": F.col("value")}).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    totals, expected = {}, set()
    for name, at, value in sorted(rows, key=lambda r: r[1]):
        n, total = totals.get(name, (0, 0))
        expected.add((name, at, value, n, total))
        totals[name] = (n + 1, total + value)
    assert len(got) == len(rows) and {tuple(r) for r in got} == expected


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_party_numbers_equal_their_sql(spark, sf):
    assert_same(parties.run_organization_party_numbers(spark, sf_dir(sf)), sf_dir(sf), parties.ORGANIZATION_PARTY_NUMBERS_SQL)


def test_party_numbers_are_never_guessed(spark):
    """Made-up organizations 1 to 7, all buyers; two of them share a name, and two parties share an id."""
    organizations = [(1, "Acme", "X1"), (2, "Twins", ""), (3, "TWINS!", None), (4, "Two held", "X4"), (5, "...", None),
                     (6, "Solo, Inc.", "unknown"), (7, None, "X1")]
    held = [(10, "X1", "other name"), (11, None, "twins"), (12, "X4", "a"), (13, "X4", "b"), (14, "", "solo inc"), (15, None, "?!"), (16, "X9", "Solo Inc")]
    day = datetime.datetime(2018, 1, 1)
    got = parties.organization_party_numbers(
        spark.createDataFrame([(i, i) for i in range(1, 8)], "id long, buyer_application_id long"),
        spark.createDataFrame([(i, i, day) for i in range(1, 8)], "id long, organization_id long, created timestamp"),
        spark.createDataFrame(organizations, "id long, name string, external_system_id string"),
        spark.createDataFrame(held, "party_id long, external_system_id string, legal_name string")).collect()
    assert {(r.organization_id, r.match, r.parties, r.party_number) for r in got} == {
        (1, "id", 1, 10), (2, "name", 1, None), (3, "name", 1, None), (4, "id", 2, None), (5, "none", 0, None), (6, "name", 1, 14)}
