import os

import pytest
from pyspark.sql import functions as F

from parcelspark.plans import exports as ex
from parcelspark.plans import inventory as inv
from parcelspark.plans import parties
from parcelspark.sinks.files import arrow_uri, child_folders
from parcelspark.sinks.xlsx import SheetSpec, export_workbooks, read_sheet
from parcelspark.sources.tables import read_table
from tests.conftest import sf_dir


def test_published_inventory_workbook(spark, tmp_path):
    root = sf_dir("sf0.01")
    rows = inv.run_published_inventory(spark, root)
    target = str(tmp_path)
    manifest = ex.export_inventory_sheet(rows, target).collect()
    assert [(m.file_name, m.sheet) for m in manifest] == [("Inventory-Export.xlsx", "Landbank Inventory")]
    sheet = read_sheet(os.path.join(target, "Inventory-Export.xlsx"))
    assert sheet[0] == list(inv.INVENTORY_SHEET_HEADERS)
    expected = rows.orderBy("position").collect()
    assert len(sheet) == len(expected) + 1 == manifest[0].rows + 1
    for got, want in zip(sheet[1:], expected):
        assert (got + [None] * 9)[0] == (want.parcel or None)
    import zipfile
    with zipfile.ZipFile(os.path.join(target, "Inventory-Export.xlsx")) as z:
        xml = z.read("xl/worksheets/sheet1.xml").decode()
        assert 'width="25"' in xml and ' s="1"' in xml


def _responses(spark, *bodies):
    """Made-up published-properties responses, oldest first: (status, body)."""
    rows = [(i, "property/getPublishedProperties", status, bytearray(body.encode()), f"2024-01-0{i + 1}")
            for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id long, endpoint string, status_code int, body binary, day string") \
        .withColumn("requested_at", F.col("day").cast("timestamp"))


GOOD = '{"success": true, "rows": [{"parcelNumber": "7001"}]}'


def test_refresh_keeps_previous_export_on_failure(spark, tmp_path):
    target, rejects = str(tmp_path / "out"), str(tmp_path / "rejects")
    path = os.path.join(target, "Inventory-Export.xlsx")
    rows = ex.refresh_inventory_export(_responses(spark, (200, GOOD)), target, rejects)
    assert [r.parcel for r in rows.collect()] == ["7001"] and read_sheet(path)[1] == ["7001"]
    before = open(path, "rb").read()
    newer = _responses(spark, (200, GOOD.replace("7001", "7002")), (500, ""))
    rows = ex.refresh_inventory_export(newer, target, rejects)
    assert [r.parcel for r in rows.collect()] == ["7002"] and open(path, "rb").read() == before
    assert [(r.response_id, r.reason) for r in spark.read.parquet(rejects).collect()] == [(1, "http_error")]


def test_refresh_without_properties_or_responses(spark, tmp_path):
    target, rejects = str(tmp_path / "out"), str(tmp_path / "rejects")
    assert ex.refresh_inventory_export(_responses(spark, (500, "")), target, rejects).isEmpty()
    assert not os.path.exists(target)
    empty = _responses(spark, (200, GOOD), (200, '{"success": true, "rows": []}'))
    assert ex.refresh_inventory_export(empty, target, rejects).isEmpty()
    assert read_sheet(os.path.join(target, "Inventory-Export.xlsx")) == [list(inv.INVENTORY_SHEET_HEADERS)]


@pytest.mark.parametrize("job,name,first_headers", [
    (ex.write_published_inventory, "Inventory-Export", ["Parcel", "Street Address"]),
    (ex.write_person_import, "person-import", ["First Name", "Last Name"]),
    (ex.write_organization_import, "organization-import", ["Class", "Legal Name"]),
    (ex.write_party_import, "party-import", ["Class", "Legal Name"]),
    (ex.write_property_import, "property-import", ["Parcel Number", "Property Status"]),
])
def test_jobs_write_their_workbooks(spark, tmp_path, job, name, first_headers):
    spark.conf.set("spark.parcelspark.export.dir", str(tmp_path))
    try:
        rows = job(spark, sf_dir("sf0.001"))
    finally:
        spark.conf.unset("spark.parcelspark.export.dir")
    file, = [f for f in os.listdir(tmp_path) if f.endswith(".xlsx")]
    assert file.startswith(name)
    sheets = [read_sheet(str(tmp_path / file), i + 1) for i in range(2 if name == "party-import" else 1)]
    assert sheets[0][0][:2] == first_headers
    assert sum(len(s) - 1 for s in sheets) == rows.count() > 0


def test_long_sheets_go_on_in_a_next_file(spark, tmp_path):
    df = spark.range(7).select(F.col("id").alias("v"))
    spec = SheetSpec("S", ("v",), ("V",))
    manifest = export_workbooks(df, str(tmp_path), [spec], file_name="w.xlsx", order_by=["v"], max_rows=4).collect()
    manifest.sort(key=lambda m: (len(m.file_name), m.file_name))
    assert [(m.file_name, m.rows) for m in manifest] == [("w.xlsx", 3), ("w.part2.xlsx", 3), ("w.part3.xlsx", 1)]
    assert [r[0] for m in manifest for r in read_sheet(str(tmp_path / m.file_name))[1:]] == [str(i) for i in range(7)]


def test_long_sheets_of_several_files(spark, tmp_path):
    """Made-up rows of two files and two sheets; each part file holds the next rows of both sheets."""
    df = spark.range(40).select(F.col("id").alias("v"), F.when(F.col("id") % 4 == 0, "a.xlsx").otherwise("b.xlsx").alias("f"),
                                F.when(F.col("id") % 2 == 0, "S").otherwise("T").alias("s"))
    specs = [SheetSpec("S", ("v",), ("V",)), SheetSpec("T", ("v",), ("V",))]
    export_workbooks(df, str(tmp_path), specs, file_col="f", sheet_col="s", order_by=["v"], max_rows=9).collect()
    found = {}
    for name in sorted(os.listdir(tmp_path), key=lambda n: (len(n), n)):
        for i in (1, 2):
            rows = [int(r[0]) for r in read_sheet(str(tmp_path / name), i)[1:]]
            assert len(rows) <= 8
            found.setdefault((name[0], i), []).extend(rows)
    assert found == {("a", 1): [*range(0, 40, 4)], ("a", 2): [], ("b", 1): [*range(2, 40, 4)], ("b", 2): [*range(1, 40, 2)]}


def test_storage_paths():
    assert arrow_uri("s3a://bucket/a b/c") == "s3://bucket/a b/c"
    assert arrow_uri("hdfs://nn:8020/work/out") == "hdfs://nn:8020/work/out"
    assert arrow_uri("/data/s3a") == "/data/s3a"


def test_folder_listings_keep_the_whole_address(spark, tmp_path):
    (tmp_path / "batch=1").mkdir()
    (tmp_path / "other").mkdir()
    assert child_folders(spark, f"file://{tmp_path}", "batch=") == [f"file:{tmp_path}/batch=1"]
    assert child_folders(spark, str(tmp_path / "none"), "batch=") == []


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_inventory_export_by_zip(spark, sf, tmp_path):
    root = sf_dir(sf)
    target = str(tmp_path)
    df = read_table(spark, root, "inventory")
    manifest = {r.postalCode: r for r in ex.inventory_export_by_zip(df, target).collect()}
    pub = df.filter("published = 'Yes'").collect()
    by_zip = {}
    for r in pub:
        by_zip.setdefault(r.postalCode, []).append(r)
    assert set(manifest) == set(by_zip)
    for z, rs in by_zip.items():
        m = manifest[z]
        sheet = read_sheet(os.path.join(target, m.file_name))
        assert sheet[0] == list(inv.INVENTORY_SHEET_HEADERS)
        ordered = sorted(rs, key=lambda r: (r.propertyAddress1 is None, r.propertyAddress1 or "", r.id))
        same_file = [zz for zz in by_zip if manifest[zz].file_name == m.file_name]
        if len(same_file) == 1:
            assert m.rows == len(rs) == len(sheet) - 1
            assert [s[1] if len(s) > 1 else None for s in sheet[1:]] == [r.propertyAddress1 or None for r in ordered]
    assert not [f for f in os.listdir(target) if f.startswith(".tmp")]


def test_cells_are_text_and_limits_enforced(spark, tmp_path):
    # made-up cells for the test: a formula-looking string and control characters
    df = spark.createDataFrame([("=1+1", "a\x01b"), ("x" * 40000, "ok")], "a string, b string")
    spec = SheetSpec("S", ("a", "b"), ("A", "B"))
    with pytest.raises(Exception):
        export_workbooks(df, str(tmp_path / "long"), [spec], file_name="w.xlsx").collect()
    assert os.listdir(tmp_path / "long") == []
    ok = df.filter(F.length("a") < 100)
    export_workbooks(ok, str(tmp_path / "fine"), [spec], file_name="w.xlsx").collect()
    sheet = read_sheet(str(tmp_path / "fine" / "w.xlsx"))
    assert sheet[1] == ["=1+1", "a_x0001_b"]


def test_party_workbook_has_both_sheets(spark, tmp_path):
    root = sf_dir("sf0.01")
    rows = parties.run_party_import(spark, root)
    import datetime
    manifest = ex.export_party_workbook(rows, str(tmp_path), datetime.date(2020, 1, 2)).collect()
    got = {m.sheet: m.rows for m in manifest}
    counts = {r.sheet: r["count"] for r in rows.groupBy("sheet").count().collect()}
    assert got == {"Organization": counts.get("Organization", 0), "Person": counts.get("Person", 0)}
    path = os.path.join(str(tmp_path), "party-import-2020-01-02.xlsx")
    assert read_sheet(path, 1)[0][:3] == ["Class", "Legal Name", "Contact.First Name"]
    assert read_sheet(path, 2)[0][-1] == "Title"


def test_formatted_sheet_sharded_by_column(spark, tmp_path):
    from parcelspark.sinks.xlsx import export_formatted_sheet
    df = spark.createDataFrame([("a", "x1", 1.5), ("a", "x2", 2.0), ("b", "y1", None)], "f string, name string, v double")
    manifest = {m.file_name: m.rows for m in export_formatted_sheet(
        df.withColumn("file", F.concat("f", F.lit(".xlsx"))), str(tmp_path), "S", ["name", "v"], ["Name", "Value"],
        currency=["v"], widths={"Name": 25}, shard_by="file", order_by=["name"]).collect()}
    assert manifest == {"a.xlsx": 2, "b.xlsx": 1}
    assert read_sheet(str(tmp_path / "a.xlsx")) == [["Name", "Value"], ["x1", "1.5"], ["x2", "2.0"]]


def test_property_import_workbook(spark, tmp_path):
    import datetime
    from parcelspark.plans import property_import as pi
    rows = pi.run_property_import(spark, sf_dir("sf0.001"))
    manifest = ex.export_property_import(rows, str(tmp_path), datetime.date(2021, 3, 4)).collect()
    assert [(m.file_name, m.sheet, m.rows) for m in manifest] == [
        ("property-import-2021-03-04.xlsx", "PropertyDescription", rows.count())]
    sheet = read_sheet(str(tmp_path / "property-import-2021-03-04.xlsx"))
    assert sheet[0] == list(pi.PROPERTY_HEADERS) and sheet[0][60] == "Trash Removal "
    assert len(sheet) == rows.count() + 1
