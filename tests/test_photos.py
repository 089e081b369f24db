import hashlib
import os

import pytest

from parcelspark.plans import photos as ph
from parcelspark.sources.tables import read_table
from tests.compare import assert_same
from tests.conftest import sf_dir

CASES = [
    (ph.run_property_image_list, ph.PROPERTY_IMAGE_LIST_SQL),
    (ph.run_image_content, ph.IMAGE_CONTENT_SQL),
    (ph.run_image_integrity, ph.IMAGE_INTEGRITY_SQL),
    (ph.run_image_filename_collisions, ph.IMAGE_FILENAME_COLLISIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, sf):
    root = sf_dir(sf)
    assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_parcel_photos_written_and_safe(spark, sf, tmp_path):
    root = sf_dir(sf)
    tables = [read_table(spark, root, t) for t in ("property_load", "inventory", "property_images", "image_blobs")]
    target = str(tmp_path / "photos")
    manifest = ph.parcel_photos(spark, *tables, target=target, rejects_path=str(tmp_path / "rejects")).collect()
    paths = [r.file_path for r in manifest]
    assert len(paths) == len(set(paths))
    for r in manifest:
        full = os.path.join(target, r.file_path)
        assert os.path.realpath(full).startswith(os.path.realpath(target) + os.sep)
        data = open(full, "rb").read()
        assert len(data) == r.byte_length and hashlib.sha256(data).hexdigest() == r.sha256
        name = r.file_path.split("/", 1)[1]
        assert all(ch.isalnum() and ch.isascii() or ch in "._-" for ch in name)
    # expected images: every listed image of the batch's parcels with bytes
    batch = {r.parcel for r in tables[0].collect() if r.parcel is not None}
    props = {r.id: r.parcelNumber for r in tables[1].collect() if r.parcelNumber in batch}
    stored = {r.image_id for r in tables[3].collect()}
    want = {r.id for r in tables[2].collect() if r.ownerType == "PROPERTY" and r.ownerId in props and r.id in stored}
    assert {r.image_id for r in manifest} == want
    written = {os.path.relpath(os.path.join(d, f), target) for d, _, fs in os.walk(target) for f in fs if not f.endswith(".crc")}
    assert written == set(paths)
    again = ph.parcel_photos(spark, *tables, target=target, rejects_path=str(tmp_path / "rejects")).collect()
    rewritten = {os.path.relpath(os.path.join(d, f), target) for d, _, fs in os.walk(target) for f in fs if not f.endswith(".crc")}
    assert rewritten == written and sorted(r.file_path for r in again) == sorted(paths)
