"""The property import: one parcel load batch enriched into the 66-column
property import sheet, and its keyed merge into a standing property table.

Plan: batch -> parcels (left, parcel number) -> assessments (left, salted
for hot parcel numbers) -> lot dimensions, centroid latitude/longitude and
boundary WKT -> the seven district labels (one spatial join over all
layers, only for parcels the batch names) -> layout -> distinct.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.functions.projection import reproject, transform_point
from parcelspark.functions.text import acquisition_date, assessment_year, sold_date
from parcelspark.functions.wkt import to_wkt
from parcelspark.operators.layouts import blank, null_text
from parcelspark.operators.skew import salted_left_join
from parcelspark.plans.parcel_geometry import whole_feet_text
from parcelspark.plans.spatial import district_label_product, matched_labels, outline_digest, parcel_shapes
from parcelspark.session import cpu_partitions, cut_lineage, export_dir, stored
from parcelspark.sinks.keyed_table import merge_into_table, read_keyed_table, replace_by_key
from parcelspark.sources.tables import read_table

# Sheet headers of the property import, in column order (one ends in a blank).
PROPERTY_HEADERS = (
    "Parcel Number", "Property Status", "Property Class", "Owner Party Number",
    "Owner Party External System Id", "Property Address.Address1", "Property Address.Address2",
    "Property Address.City", "Property Address.County", "Property Address.State",
    "Property Address.Postal Code", "Status Date", "Property Manager Party Number",
    "Property Manager Party External System Id", "Update", "Available", "Foreclosure Year",
    "Inventory Type", "Legal Description", "Listing Comments",
    "Maintenance Manager Party External System Id", "Maintenance Manager Party Number",
    "Parcel Square Footage", "Parcel Length", "Parcel Width", "Published", "Tags", "Latitude",
    "Longitude", "Parcel Boundary", "Census Tract", "Congressional District",
    "Legislative District", "Local District", "Neighborhood", "School District",
    "Voting Precinct", "Zoned As", "Acquisition Amount", "Acquisition Date",
    "Acquisition Method", "Sold Amount", "Sold Date", "Actual Disposition", "Asking Price",
    "Assessment Year", "Current Assessment", "Minimum Bid Amount", "Block Condition",
    "Brush Removal", "Cleanup Assessment", "Demolition Needed", "Environmental Cleanup Needed",
    "Market Condition", "Potential Use", "Property Condition", "Property of Interest",
    "Quiet Title", "Rehab Candidate", "Target Disposition", "Trash Removal ",
    "Custom.BEP Mortgage Expiration Date", "Custom.BLC Number", "Custom.CDC",
    "Custom.Grant Program", "Custom.Sales Program",
)
PROPERTY_SHEET_NAME = "PropertyDescription"


def column_name(header: str) -> str:
    """snake_case column name of a sheet header."""
    out = "".join(ch.lower() if ch.isalnum() else "_" for ch in header.strip())
    while "__" in out:
        out = out.replace("__", "_")
    return out.strip("_")


PROPERTY_COLUMNS = tuple(column_name(h) for h in PROPERTY_HEADERS)


@dataclass(frozen=True)
class ImportSite:
    """Constants of one land bank's import: owner and manager parties,
    city, county, state and the assessment year."""
    owner_party_id: str = "INDY1000"
    property_manager_party_id: str = "INDY1003"
    maintenance_manager_party_id: str = "INDY1007"
    city: str = "INDIANAPOLIS"
    county: str = "MARION"
    state: str = "IN"
    published_flag: str = "N"
    quiet_title_flag: str = "N"
    assessment_year: int = 2017
    legacy_dimension_order: bool = False


def enriched_records(batch: DataFrame, parcels: DataFrame, assessments: DataFrame) -> DataFrame:
    """Batch rows with their parcel (all columns) and assessment rows."""
    b = batch.select(F.col("parcel").alias("batch_parcel"), "property_status", "property_class",
                     "inventory_type", "tag")
    p = parcels.select("parcel_c", "streetAddress", "zipcode", "estsqft",
                       outline_digest(F.col("geom_wkt")).alias("outline"))
    a = assessments.select("Parcel_Number", "Legal_Description", "Deed_Date", "Gross_Value")
    # Only the batch's part of the county-wide assessments goes on to the join and its search for hot keys.
    a = a.join(b.select(F.col("batch_parcel").alias("Parcel_Number")).distinct(), "Parcel_Number", "left_semi").distinct()
    bp = b.join(p, b.batch_parcel == p.parcel_c, "left")
    return salted_left_join(bp, a, "parcel_c", "Parcel_Number")


def batch_parcel_labels(batch: DataFrame, parcels: DataFrame, districts: DataFrame) -> DataFrame:
    """Geometry derivations and the product of district labels for every
    distinct (parcel number, outline) the batch names."""
    wanted = parcels.join(batch.select(F.col("parcel").alias("parcel_c")).distinct(), "parcel_c", "left_semi")
    # Parse the batch's parcels once, spread over every core, and store them:
    # both the label join and the geometry columns read the stored shapes.
    wanted = wanted.select("parcel_c", "geom_wkt", outline_digest(F.col("geom_wkt")).alias("outline"))
    wanted = wanted.repartition(cpu_partitions(parcels.sparkSession))
    shapes = cut_lineage(parcel_shapes(wanted))
    labels = district_label_product(shapes, districts)
    geo = shapes.select("parcel_c", "outline", "geom_wkt", "pgeom", "penv", "cx", "cy").dropDuplicates(
        ["parcel_c", "outline"])
    dx = F.col("penv.xmax") - F.col("penv.xmin")
    dy = F.col("penv.ymax") - F.col("penv.ymin")
    ll = transform_point(F.col("cx"), F.col("cy"), 2965, 4326)
    kind = F.when(F.upper(F.ltrim("geom_wkt")).startswith("MULTI"), "MULTIPOLYGON").otherwise("POLYGON")
    geo = geo.select(
        "parcel_c", "outline",
        whole_feet_text(F.least(dx, dy)).alias("_short"), whole_feet_text(F.greatest(dx, dy)).alias("_long"),
        ll["y"].alias("_lat"), ll["x"].alias("_lon"),
        to_wkt(reproject(F.col("pgeom"), 2965, 4326), kind).alias("_boundary"))
    return geo.join(labels, ["parcel_c", "outline"], "left")


def property_layout(site: ImportSite):
    status, deed, gross = F.col("property_status"), F.col("Deed_Date"), F.col("Gross_Value")
    length, width = (F.col("_short"), F.col("_long")) if site.legacy_dimension_order else (
        F.col("_long"), F.col("_short"))
    values = {
        "Parcel Number": F.col("parcel_c"),
        "Property Status": status,
        "Property Class": F.col("property_class"),
        "Owner Party External System Id": F.lit(site.owner_party_id),
        "Property Address.Address1": F.col("streetAddress"),
        "Property Address.City": F.lit(site.city),
        "Property Address.County": F.lit(site.county),
        "Property Address.State": F.lit(site.state),
        "Property Address.Postal Code": F.col("zipcode"),
        "Property Manager Party External System Id": F.lit(site.property_manager_party_id),
        "Inventory Type": F.col("inventory_type"),
        "Legal Description": F.col("Legal_Description"),
        "Maintenance Manager Party External System Id": F.lit(site.maintenance_manager_party_id),
        "Parcel Square Footage": F.col("estsqft"),
        "Parcel Length": length,
        "Parcel Width": width,
        "Published": F.lit(site.published_flag),
        "Tags": F.col("tag"),
        "Latitude": F.col("_lat"),
        "Longitude": F.col("_lon"),
        "Parcel Boundary": F.col("_boundary"),
        "Census Tract": F.col("census_tract"),
        "Local District": F.col("local_district"),
        "Neighborhood": F.col("neighborhood"),
        "School District": F.col("school_district"),
        "Zoned As": F.col("zoned_as"),
        "Acquisition Date": acquisition_date(status, deed, site.assessment_year),
        "Sold Date": sold_date(status, deed),
        "Assessment Year": assessment_year(gross, site.assessment_year),
        "Current Assessment": gross,
        "Market Condition": F.col("market_condition"),
        "Quiet Title": F.lit(site.quiet_title_flag),
        "Custom.CDC": F.col("cdc_name"),
    }
    null_headers = {"Congressional District", "Legislative District", "Voting Precinct",
                    "Acquisition Amount", "Actual Disposition", "Minimum Bid Amount", "Block Condition"}
    layout = []
    for header, name in zip(PROPERTY_HEADERS, PROPERTY_COLUMNS):
        if header in values:
            layout.append((name, values[header]))
        elif header in null_headers:
            layout.append((name, null_text()))
        else:
            layout.append((name, blank()))
    return layout


def property_import(batch: DataFrame, parcels: DataFrame, assessments: DataFrame,
                    districts: DataFrame, site: ImportSite = ImportSite()) -> DataFrame:
    """The 66-column property import of one load batch (distinct rows)."""
    records = enriched_records(batch, parcels, assessments)
    labels = batch_parcel_labels(batch, parcels, districts)
    joined = records.join(labels.withColumnRenamed("parcel_c", "_lpc").withColumnRenamed("outline", "_outline"),
                          (records["parcel_c"] == F.col("_lpc")) & records["outline"].eqNullSafe(F.col("_outline")),
                          "left")
    return joined.select(*[expr.alias(name) for name, expr in property_layout(site)]).distinct()


def run_property_import(spark: SparkSession, root: str) -> DataFrame:
    return property_import(*(read_table(spark, root, t) for t in
                             ("property_load", "parcels", "assessments", "districts")))


def property_import_merge(batch: DataFrame, parcels: DataFrame, assessments: DataFrame, districts: DataFrame,
                          table_path: str, site: ImportSite = ImportSite()) -> DataFrame:
    """Merge one batch's import rows into the standing table at ``table_path``
    and return the whole table.

    The batch's rows replace those of the same parcel number; all others stay,
    also those without a parcel number.
    """
    incoming = property_import(batch, parcels, assessments, districts, site)
    merge_into_table(incoming, table_path, "parcel_number", replace_by_key("parcel_number"))
    return read_keyed_table(batch.sparkSession, table_path, incoming.schema)


def run_property_import_merge(spark: SparkSession, root: str) -> DataFrame:
    tables = [read_table(spark, root, t) for t in ("property_load", "parcels", "assessments", "districts")]
    return property_import_merge(*tables, table_path=f"{export_dir(spark)}/property-table")


def property_import_repeats(batch: DataFrame, parcels: DataFrame, assessments: DataFrame, districts: DataFrame,
                            year: int = ImportSite.assessment_year) -> DataFrame:
    """Parcels that land on the import sheet more than once, and in which columns
    their rows differ: batch entry, parcel, assessment or district.

    The sheet combines every entry of a parcel with every parcel row, assessment and
    district label, so its rows are counted as products of what each table holds for
    the parcel; the sheet itself, long where a parcel has many assessments, isn't formed.
    """
    entries = batch.filter("parcel IS NOT NULL").select("parcel", "property_status", "property_class", "inventory_type", "tag").distinct()
    wanted = stored(entries.select("parcel").distinct(), "wanted")

    # An assessment shows other dates for sold entries than for unsold ones, and none without a status.
    status = F.col("property_status")
    kind = F.when(status.isNull(), "none").when(status == "Sold", "Sold").otherwise("unsold")
    shown = F.nullif(F.col("kind"), F.lit("none"))
    assessed = (assessments.join(wanted.withColumnRenamed("parcel", "Parcel_Number"), "Parcel_Number", "left_semi")
                .withColumn("kind", F.explode(F.array(F.lit("none"), F.lit("Sold"), F.lit("unsold"))))
                .groupBy(F.col("Parcel_Number").alias("parcel"), "kind").agg(F.count_distinct(F.struct(
                    "Legal_Description", "Gross_Value", acquisition_date(shown, F.col("Deed_Date"), year).alias("acquired"),
                    sold_date(shown, F.col("Deed_Date")).alias("sold"))).alias("assessments")))
    n = F.coalesce("assessments", F.lit(1))
    by_entry = (entries.groupBy("parcel", kind.alias("kind")).agg(F.count(F.lit(1)).alias("entries"))
                .join(assessed, ["parcel", "kind"], "left").groupBy("parcel").agg(
                    F.sum(F.col("entries") * n).alias("entry_rows"), (F.sum("entries") > 1).alias("batch_differs"),
                    (F.max(n) > 1).alias("assessment_differs")))

    lots = stored(parcels.join(wanted.withColumnRenamed("parcel", "parcel_c"), "parcel_c", "left_semi").select(
        F.col("parcel_c").alias("parcel"), "streetAddress", "zipcode", "estsqft", "geom_wkt",
        outline_digest(F.col("geom_wkt")).alias("outline")).distinct(), "lots")
    outlines = (lots.select("outline", "geom_wkt").repartition(cpu_partitions(parcels.sparkSession), "outline")
                .dropDuplicates(["outline"]))
    labels = (matched_labels(parcel_shapes(outlines), districts).select("outline", "_layer", "_label").distinct()
              .groupBy("outline", "_layer").agg(F.count(F.lit(1)).alias("labels"))
              .groupBy("outline").agg(F.product("labels").cast("long").alias("labels")))
    n = F.coalesce("labels", F.lit(1))
    by_lot = lots.join(labels, "outline", "left").groupBy("parcel").agg(
        F.sum(n).alias("lot_rows"), (F.count(F.lit(1)) > 1).alias("parcel_differs"), (F.max(n) > 1).alias("district_differs"))
    rows = by_entry.join(by_lot, "parcel").withColumn("sheet_rows", F.col("entry_rows") * F.col("lot_rows"))
    return rows.filter("sheet_rows > 1").select(F.col("parcel").alias("parcel_number"), "sheet_rows", "batch_differs",
                                                "parcel_differs", "assessment_differs", "district_differs")


def run_property_import_repeats(spark: SparkSession, root: str) -> DataFrame:
    return property_import_repeats(*(read_table(spark, root, t) for t in
                                     ("property_load", "parcels", "assessments", "districts")))
