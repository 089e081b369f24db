import os

import pyarrow.parquet as pq
import pytest

from parcelspark.plans import photos as ph
from parcelspark.plans import responses as rp
from parcelspark.sources.tables import read_table, table_path
from parcelspark.streaming.failure_rate import current_failure_rates, hourly_health, start_failure_rate
from parcelspark.streaming.inventory_snapshot import current_snapshot, start_inventory_snapshot
from parcelspark.streaming.inventory_upsert import current_inventory, start_inventory_upsert
from parcelspark.streaming.photo_export import exported_photos, start_photo_export
from parcelspark.sources.responses import decode_responses
from tests.conftest import sf_dir


def _chunks(src, folder, n=4, reverse_key=None):
    """Split a table into n files, newest rows first, to arrive out of order."""
    table = pq.read_table(src)
    if reverse_key:
        table = table.sort_by([(reverse_key, "descending")])
    os.makedirs(folder, exist_ok=True)
    size = (table.num_rows + n - 1) // n
    paths = []
    for i in range(n):
        part = table.slice(i * size, size)
        path = os.path.join(folder, f"part-{i}.parquet")
        paths.append((path, part))
    return paths


def _feed(parts, upto):
    for path, part in parts[:upto]:
        if not os.path.exists(path):
            pq.write_table(part, path)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_snapshot_stream_out_of_order_with_restart(spark, tmp_path, sf):
    root = sf_dir(sf)
    source = str(tmp_path / "src")
    parts = _chunks(table_path(root, "api_responses"), source, reverse_key="requested_at")
    _feed(parts, 2)
    start_inventory_snapshot(spark, source, str(tmp_path / "ck"), str(tmp_path / "out"), max_files_per_trigger=1)
    _feed(parts, 4)
    start_inventory_snapshot(spark, source, str(tmp_path / "ck"), str(tmp_path / "out"), max_files_per_trigger=1)
    got = current_snapshot(spark, str(tmp_path / "out"))
    want = rp.run_published_inventory_from_responses(spark, root)
    assert _rows(got) == _rows(want)
    rejects = spark.read.parquet(str(tmp_path / "out" / "rejects"))
    assert rejects.count() == rejects.select("response_id").distinct().count()


def test_photo_stream_matches_batch(spark, tmp_path):
    root = sf_dir("sf0.01")
    source = str(tmp_path / "src")
    parts = _chunks(table_path(root, "property_images"), source, reverse_key="created")
    inv, blobs = read_table(spark, root, "inventory"), read_table(spark, root, "image_blobs")
    _feed(parts, 1)
    start_photo_export(spark, source, inv, blobs, str(tmp_path / "ck"), str(tmp_path / "out"))
    _feed(parts, 4)
    start_photo_export(spark, source, inv, blobs, str(tmp_path / "ck"), str(tmp_path / "out"))
    got = exported_photos(spark, str(tmp_path / "out"))
    want_ids = {r.image_id for r in ph.run_image_content(spark, root).collect() if not r.missing}
    rows = got.collect()
    assert {r.image_id for r in rows} == want_ids and len(rows) == len(want_ids)
    for r in rows:
        assert os.path.getsize(tmp_path / "out" / "files" / r.file_path) == r.byte_length


def test_failure_rate_stream_matches_batch(spark, tmp_path):
    root = sf_dir("sf0.1")
    source = str(tmp_path / "src")
    parts = _chunks(table_path(root, "api_responses"), source, reverse_key="requested_at")
    _feed(parts, 3)
    start_failure_rate(spark, source, str(tmp_path / "ck"), str(tmp_path / "out"))
    _feed(parts, 4)
    start_failure_rate(spark, source, str(tmp_path / "ck"), str(tmp_path / "out"))
    got = current_failure_rates(spark, str(tmp_path / "out"))
    want = hourly_health(decode_responses(read_table(spark, root, "api_responses")))
    assert _rows(got) == _rows(want)
    assert sum(r.responses for r in got.collect()) == read_table(spark, root, "api_responses").count()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_upsert_stream_keeps_newest(spark, tmp_path, sf):
    root = sf_dir(sf)
    source = str(tmp_path / "src")
    parts = _chunks(table_path(root, "inventory"), source, reverse_key="updatedAt")
    _feed(parts, 2)
    start_inventory_upsert(spark, source, str(tmp_path / "ck"), str(tmp_path / "out"))
    _feed(parts, 4)
    start_inventory_upsert(spark, source, str(tmp_path / "ck"), str(tmp_path / "out"))
    got = {r.parcelNumber: r for r in current_inventory(spark, str(tmp_path / "out")).collect()}
    best = {}
    for r in read_table(spark, root, "inventory").collect():
        if r.parcelNumber:
            k = (r.updatedAt, r.id)
            if r.parcelNumber not in best or k > (best[r.parcelNumber].updatedAt, best[r.parcelNumber].id):
                best[r.parcelNumber] = r
    assert set(got) == set(best)
    for k, r in best.items():
        assert (got[k].id, got[k].updatedAt, got[k].askingPrice) == (r.id, r.updatedAt, r.askingPrice)
