import os

import pytest
from pyspark.sql import functions as F

from parcelspark.plans import parcel_geometry as pg
from parcelspark.plans import parcels as pj
from parcelspark.plans import property_import as pi
from parcelspark.sinks.keyed_table import merge_into_table, read_keyed_table, replace_by_key
from parcelspark.sources.tables import read_table
from tests.conftest import sf_dir


def test_property_import_layout_and_joins(spark):
    root = sf_dir("sf0.01")
    out = pi.run_property_import(spark, root)
    assert len(out.columns) == 66 and len(pi.PROPERTY_HEADERS) == 66
    assert pi.PROPERTY_HEADERS[60] == "Trash Removal "
    rows = out.collect()
    # Every distinct record of the non-spatial part is present.
    rec = pj.run_parcel_records(spark, root)
    want = {(r.parcel_number, r.property_status, r.legal_description, r.acquisition_date, r.sold_date)
            for r in rec.collect()}
    got = {(r.parcel_number, r.property_status, r.legal_description, r.acquisition_date, r.sold_date)
           for r in rows}
    assert got == want
    # Lot dimensions: the longer side under Length.
    dims = {}
    for r in pg.run_lot_dimensions(spark, root).collect():
        dims.setdefault(r.parcel_c, set()).add((r.width, r.length))
    for r in rows:
        if r.parcel_number is not None:
            assert (r.parcel_width, r.parcel_length) in dims[r.parcel_number]
        assert r.owner_party_external_system_id == "INDY1000" and r.quiet_title == "N"
        assert r.congressional_district is None and r.owner_party_number == ""


def _files(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def _merged(spark, path, rows):
    incoming = spark.createDataFrame(rows, "parcel_number string, v string")
    merge_into_table(incoming, path, "parcel_number", replace_by_key("parcel_number"))
    return sorted((tuple(r) for r in read_keyed_table(spark, path, incoming.schema).collect()), key=repr)


def test_merge_replaces_rows_by_parcel_number(spark, tmp_path):
    path = str(tmp_path / "table")
    assert read_keyed_table(spark, path, "parcel_number string, v string").collect() == []
    _merged(spark, path, [("1", "old"), ("2", "old"), ("2", "older"), (None, "old")] + [(f"x{i}", "x") for i in range(300)])
    before = _files(path)
    got = _merged(spark, path, [("2", "new"), ("3", "new"), (None, "new"), (None, "old")])
    assert [r for r in got if r[1] != "x"] == sorted(
        [("1", "old"), ("2", "new"), ("3", "new"), (None, "old"), (None, "new")], key=repr)
    assert len(got) == 305
    # The second merge wrote the partitions of its three keys, not the whole table.
    assert 1 <= len({os.path.dirname(f) for f in before - _files(path)}) <= 3
    assert _merged(spark, path, []) == got


def test_a_failed_merge_leaves_the_table(spark, tmp_path):
    path = str(tmp_path / "table")
    _merged(spark, path, [("1", "old"), ("2", "old")])
    before = _files(path)
    incoming = spark.createDataFrame([("1", "new")], "parcel_number string, v string")
    with pytest.raises(Exception, match="made to fail"):
        merge_into_table(incoming, path, "parcel_number",
                         lambda standing, new: new.withColumn("v", F.raise_error(F.lit("made to fail")).cast("string")))
    assert _files(path) == before


def test_second_batch_changes_its_own_parcels_only(spark, tmp_path):
    tables = [read_table(spark, sf_dir("sf0.001"), t) for t in ("property_load", "parcels", "assessments", "districts")]
    path = str(tmp_path / "table")
    whole = pi.property_import_merge(*tables, table_path=path).collect()
    some = sorted({r.parcel for r in tables[0].collect() if r.parcel})[:3]
    changed = tables[0].filter(F.col("parcel").isin(some)).withColumn("tag", F.lit("second"))
    after = pi.property_import_merge(changed, *tables[1:], table_path=path).collect()
    untouched = lambda rows: sorted((repr(r) for r in rows if r.parcel_number not in some))
    assert untouched(after) == untouched(whole)
    own = [r for r in after if r.parcel_number in some]
    assert own and {r.tags for r in own} == {"second"}


def test_every_value_of_a_small_batch(spark):
    """One made-up lot of 100 by 50 feet inside one district of each layer."""
    outline = "POLYGON((200000 1650000,200100 1650000,200100 1650050,200000 1650050,200000 1650000))"
    around = "POLYGON((199000 1649000,201000 1649000,201000 1651000,199000 1651000,199000 1649000))"
    root = sf_dir("sf0.001")
    like = {t: read_table(spark, root, t) for t in ("property_load", "parcels", "assessments", "districts")}

    def made_up(table, rows):
        schema = like[table].schema
        texts = spark.createDataFrame([[r.get(f.name) for f in schema] for r in rows],
                                      ", ".join(f"`{f.name}` string" for f in schema))
        return texts.select(*[F.col(f.name).cast(f.dataType) for f in schema])

    labels = {"census_tract": "1809", "neighborhood": "Elm", "market_area": "D", "school_district": "Alder Schools",
              "zoning": "I3", "council_district": "District 1"}
    districts = made_up("districts", [
        {"district_id": str(i), "layer": layer, "label": label, "srid": "2965", "geom_wkt": around}
        for i, (layer, label) in enumerate(labels.items())] + [
        {"district_id": "9", "layer": "cdc_area", "label": "NEAR east", "srid": "4326",
         "geom_wkt": "POLYGON((-86.2 39.7,-86.0 39.7,-86.0 39.8,-86.2 39.8,-86.2 39.7))"}])
    out = pi.property_import(
        made_up("property_load", [{"parcel": "7", "property_status": "Sold", "property_class": "Lot",
                                   "inventory_type": "Own", "tag": "t"}]),
        made_up("parcels", [{"parcel_c": "7", "streetAddress": "1 A ST", "zipcode": "46201", "estsqft": "5000",
                             "srid": "2965", "geom_wkt": outline}]),
        made_up("assessments", [{"Parcel_Number": "7", "Legal_Description": "LOT 1", "Deed_Date": "2016-05-04",
                                 "Gross_Value": "900"}]), districts)
    row, = out.collect()
    got = row.asDict()
    assert got.pop("latitude") == pytest.approx(39.7776, abs=2e-4)
    assert got.pop("longitude") == pytest.approx(-86.1222, abs=2e-4)
    boundary = got.pop("parcel_boundary")
    corners = [tuple(map(float, c.split())) for c in boundary.removeprefix("POLYGON ((").removesuffix("))").split(",")]
    assert len(corners) == 5 and corners[0] == corners[4]
    assert all(abs(x + 86.1222) < 4e-4 and abs(y - 39.7776) < 4e-4 for x, y in corners)
    filled = {
        "parcel_number": "7", "property_status": "Sold", "property_class": "Lot",
        "owner_party_external_system_id": "INDY1000", "property_address_address1": "1 A ST",
        "property_address_city": "INDIANAPOLIS", "property_address_county": "MARION", "property_address_state": "IN",
        "property_address_postal_code": "46201", "property_manager_party_external_system_id": "INDY1003",
        "inventory_type": "Own", "legal_description": "LOT 1",
        "maintenance_manager_party_external_system_id": "INDY1007", "parcel_square_footage": 5000,
        "parcel_length": "100", "parcel_width": "50", "published": "N", "tags": "t", "census_tract": "1809",
        "local_district": "District 1", "neighborhood": "Elm", "school_district": "Alder Schools", "zoned_as": "I3",
        "market_condition": "D", "custom_cdc": "Near East", "sold_date": "05/04/2016", "assessment_year": "2017",
        "current_assessment": 900, "quiet_title": "N",
    }
    null = {"congressional_district", "legislative_district", "voting_precinct", "acquisition_amount",
            "acquisition_date", "actual_disposition", "minimum_bid_amount", "block_condition"}
    blank = set(got) - set(filled) - null
    assert len(blank) == 63 - 29 - 8
    assert got == filled | dict.fromkeys(null) | dict.fromkeys(blank, "")
