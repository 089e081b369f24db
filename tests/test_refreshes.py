"""Replayed refreshes of the public inventory. All response bodies are made up for the tests."""

import datetime
import glob
import json
import os
import zipfile

from pyspark.sql import functions as F

from parcelspark.operators.ordered import carry_forward
from parcelspark.plans import exports, refreshes, responses as rp
from parcelspark.sources.responses import read_envelope
from parcelspark.sources.tables import read_table
from tests.conftest import sf_dir

SCHEMA = "response_id long, requested_at timestamp, endpoint string, status_code int, body binary"


def _responses(spark, bodies):
    start = datetime.datetime(2018, 1, 1)
    return spark.createDataFrame([(i, start + datetime.timedelta(hours=i // 2), rp.PUBLISHED_ENDPOINT, code,
                                   bytearray(body if isinstance(body, bytes) else json.dumps(body).encode()))
                                  for i, (code, body) in enumerate(bodies)], SCHEMA)


def _replay(rows):
    """(log, changes) by walking through the responses in order."""
    log, changes, current, held = [], [], None, None
    for r in sorted(rows, key=lambda r: (r.requested_at, r.response_id)):
        ok, success, records = read_envelope(bytes(r.body))
        if not (ok and success is True and r.status_code < 400):
            log.append((r.response_id, "kept", None, current))
            continue
        now = {}
        for text in records or []:
            e = json.loads(text)
            if isinstance(e, dict) and e.get("id") is not None:
                now.setdefault(e["id"], (None if e.get("askingPrice") is None else round(float(e["askingPrice"]), 2), e.get("currentStatus")))
        current = r.response_id
        log.append((r.response_id, "written", len(records or []), current))
        if held is not None:
            for i in held.keys() | now.keys():
                old, new = held.get(i), now.get(i)
                if old != new:
                    kind = "added" if old is None else "removed" if new is None else "changed"
                    changes.append((r.response_id, i, kind, *[x for pair in zip(old or (None,) * 2, new or (None,) * 2) for x in pair]))
        held = now
    return log, changes


def _periods(rows):
    """(property, first response, listed, unlisted, snapshots, first and last price) by walking through the snapshots."""
    held, open_, out = [], {}, []
    for r in sorted(rows, key=lambda r: (r.requested_at, r.response_id)):
        ok, success, records = read_envelope(bytes(r.body))
        if ok and success is True and r.status_code < 400:
            now = {}
            for e in map(json.loads, records or []):
                if isinstance(e, dict) and e.get("id") is not None:
                    now.setdefault(e["id"], None if e.get("askingPrice") is None else round(float(e["askingPrice"]), 2))
            for i in open_.keys() - now.keys():
                out.append((i, *open_[i][:2], r.requested_at, *open_.pop(i)[2:]))
            for i, price in now.items():
                first = open_.get(i, (r.response_id, r.requested_at, 0, price, None))
                open_[i] = (*first[:2], first[2] + 1, first[3], price)
    return out + [(i, *p[:2], None, *p[2:]) for i, p in open_.items()]


def _check(responses):
    got = [(r.property_id, r.first_response_id, r.listed_at, r.unlisted_at, r.snapshots, *(None if p is None else float(p) for p in (r.first_price, r.last_price)))
           for r in refreshes.listing_periods(responses).collect()]
    assert sorted(got, key=repr) == sorted(_periods(responses.filter(F.col("endpoint") == rp.PUBLISHED_ENDPOINT).collect()), key=repr)
    return _check_changes(responses)


def _check_changes(responses):
    log, changes = _replay(responses.filter(F.col("endpoint") == rp.PUBLISHED_ENDPOINT).collect())
    got = [(r.response_id, r.action, r.row_count, r.current_response_id) for r in refreshes.inventory_refresh_log(responses).collect()]
    assert sorted(got) == sorted(log)
    got = [(r.response_id, r.property_id, r.change, None if r.old_price is None else float(r.old_price),
            None if r.new_price is None else float(r.new_price), r.old_status, r.new_status)
           for r in refreshes.published_inventory_changes(responses).collect()]
    assert sorted(got, key=repr) == sorted(changes, key=repr)
    return log, changes


def test_replay_of_stored_responses(spark):
    for sf in ("sf0.1", "odd"):
        log, changes = _check(read_table(spark, sf_dir(sf), "api_responses"))
        assert log
    assert changes is not None


def test_changes_between_made_up_snapshots(spark):
    def listing(*rows):
        return 200, {"success": True, "rows": [dict(zip(("id", "askingPrice", "currentStatus"), r)) for r in rows]}
    log, changes = _check(_responses(spark, [
        (500, b"<html>"), listing((1, 10.5, "Available"), (2, None, "Sold"), (1, 99, "Sold")), (200, b'{"success": false}'),
        listing((1, 10.5, "Available"), (2, 7, "Sold"), (3, 1, None), (None, 5, "Sold")), listing(), (404, b""), listing((3, 1, None)),
        (200, {"success": True}), listing((3, 1, "available"))]))
    assert [c[:3] for c in changes if c[0] == 3] == [(3, 2, "changed"), (3, 3, "added")] and log[5][3] == 4


def test_last_value_is_carried_over_many_partitions(spark):
    rows = spark.range(0, 500, 1, 16).withColumn("at", F.hash("id"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for before_row in (False, True):
            value = F.when(F.col("id") % 97 == 5, F.col("id"))
            got = {r.id: r.latest for r in carry_forward(rows, ("at", "id"), value, "latest", before_row).collect()}
            expected, newest = {}, None
            for r in sorted(rows.collect(), key=lambda r: (r.at, r.id)):
                own = r.id if r.id % 97 == 5 else newest
                expected[r.id], newest = (newest if before_row else own), own
            assert got == expected
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _sheet_rows(folder):
    with zipfile.ZipFile(os.path.join(folder, "Inventory-Export.xlsx")) as z:
        return z.read("xl/worksheets/sheet1.xml").decode().count("<row ")


def test_replay_leaves_the_export_of_the_last_success(spark, tmp_path):
    listed = (200, {"success": True, "rows": [{"id": 1}, {"id": 2}]})
    for name, bodies, rows, failed in (("failed last", [listed, (500, b"x")], 3, 1), ("empty last", [listed, (200, {"success": True, "rows": []})], 1, 0)):
        target = str(tmp_path / name)
        exports.replay_inventory_refreshes(_responses(spark, bodies), target, f"{target}-rejects")
        assert _sheet_rows(target) == rows
        assert spark.read.parquet(f"{target}-rejects").count() == failed
    target = str(tmp_path / "no success")
    assert exports.replay_inventory_refreshes(_responses(spark, [(500, b"x")]), target, f"{target}-rejects").count() == 1
    assert not glob.glob(f"{target}/*.xlsx")
