"""Workbook exports: the public inventory sheet, one inventory workbook per
ZIP code, the buyer (party) workbook and the property import workbook."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.operators.layouts import (
    ORGANIZATION_COLUMNS, ORGANIZATION_HEADERS, PERSON_COLUMNS, PERSON_HEADERS,
)
from parcelspark.plans.inventory import (
    INVENTORY_FILE_NAME, INVENTORY_SHEET_FIELDS, INVENTORY_SHEET_HEADERS, INVENTORY_SHEET_NAME, published,
    run_published_inventory,
)
from parcelspark.plans.parties import (
    run_organization_import, run_party_import, run_person_import, sort_organizations,
)
from parcelspark.plans.property_import import (
    PROPERTY_COLUMNS, PROPERTY_HEADERS, PROPERTY_SHEET_NAME, ImportSite, property_import, run_property_import,
)
from parcelspark.plans.refreshes import inventory_refresh_log
from parcelspark.plans.responses import (
    PUBLISHED_ENDPOINT, failed_newest_response, published_inventory_from_responses, response_rejects,
)
from parcelspark.session import export_dir, stored
from parcelspark.sinks.files import path_exists
from parcelspark.sinks.xlsx import SheetSpec, export_workbooks
from parcelspark.sources.csv_batch import load_csv_batch
from parcelspark.sources.tables import read_table

INVENTORY_COLUMNS = tuple(c for c, _ in INVENTORY_SHEET_FIELDS)
# Column widths of the public inventory sheet, by header.
INVENTORY_WIDTHS = {"Street Address": 25, "Property Class": 25}
INVENTORY_SHEET = SheetSpec(INVENTORY_SHEET_NAME, INVENTORY_COLUMNS, INVENTORY_SHEET_HEADERS,
                            currency=("price",), widths=INVENTORY_WIDTHS)


def export_inventory_sheet(sheet_rows: DataFrame, target: str, file_name: str = INVENTORY_FILE_NAME) -> DataFrame:
    """Write the public inventory sheet (rows in ``position`` order) and
    return the manifest.  The file holds one sheet, so one task writes it."""
    return export_workbooks(sheet_rows, target, [INVENTORY_SHEET], file_name=file_name, order_by=["position"])


def write_published_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Write the public inventory sheet and return its rows."""
    rows = stored(run_published_inventory(spark, root), "published-inventory")
    export_inventory_sheet(rows, export_dir(spark)).collect()
    return rows


def refresh_inventory_export(responses: DataFrame, target: str, rejects_path: str,
                             file_name: str = INVENTORY_FILE_NAME) -> DataFrame:
    """Rebuild the public inventory from the stored responses and return its rows.

    When the newest response succeeded, its rows replace the export (a sheet
    of headers if it lists no property).  When it failed, a reject is added to
    ``rejects_path`` and a previous export stays as it is; if there is none,
    the newest successful response, if any, gives the first one.
    """
    spark = responses.sparkSession
    rows = stored(published_inventory_from_responses(responses), "published-inventory")
    failed = failed_newest_response(responses)
    if not failed.isEmpty():
        failed.select(F.lit(file_name).alias("file_name"), "*", F.current_timestamp().alias("recorded_at")) \
            .write.mode("append").parquet(rejects_path)
        if rows.isEmpty() or path_exists(spark, f"{target}/{file_name}"):
            return rows
    export_inventory_sheet(rows, target, file_name).collect()
    return rows


def write_inventory_from_responses(spark: SparkSession, root: str) -> DataFrame:
    target = export_dir(spark)
    return refresh_inventory_export(read_table(spark, root, "api_responses"), f"{target}/refreshed",
                                    f"{target}/refreshed-rejects")


def replay_inventory_refreshes(responses: DataFrame, target: str, rejects_path: str,
                               file_name: str = INVENTORY_FILE_NAME) -> DataFrame:
    """Replay all stored refreshes of the public inventory and return their log.

    The export is left as the last success defines it, with headers only if that
    brought no records; every failed response is added to ``rejects_path``.
    """
    log = stored(inventory_refresh_log(responses), "refresh-log")
    refreshes = responses.filter(F.col("endpoint") == PUBLISHED_ENDPOINT)
    response_rejects(refreshes).select(F.lit(file_name).alias("file_name"), "*", F.current_timestamp().alias("recorded_at")) \
        .write.mode("append").parquet(rejects_path)
    if not log.filter(F.col("action") == "written").isEmpty():
        export_inventory_sheet(published_inventory_from_responses(responses), target, file_name).collect()
    return log


def write_inventory_refresh_log(spark: SparkSession, root: str) -> DataFrame:
    target = export_dir(spark)
    return replay_inventory_refreshes(read_table(spark, root, "api_responses"), f"{target}/replayed",
                                      f"{target}/replayed-rejects")


def zip_file_name(postal_code):
    """'inventory-<ZIP>.xlsx'; NULL or empty ZIP gives 'none', and every
    character outside A-Z, a-z, 0-9 and '-' becomes '_'."""
    safe = F.regexp_replace(postal_code, r"[^A-Za-z0-9-]", "_")
    name = F.when(postal_code.isNull() | (postal_code == ""), F.lit("none")).otherwise(safe)
    return F.concat(F.lit("inventory-"), name, F.lit(".xlsx"))


def inventory_export_by_zip(inventory: DataFrame, target: str) -> DataFrame:
    """Write one workbook per ZIP code of the whole published inventory, each
    from the task holding its rows, and return the manifest per ZIP code."""
    rows = published(inventory).select("postalCode", zip_file_name(F.col("postalCode")).alias("file_name"), "id",
                                       *[F.col(src).alias(dst) for dst, src in INVENTORY_SHEET_FIELDS])
    written = export_workbooks(rows, target, [INVENTORY_SHEET], file_col="file_name",
                               order_by=["street_address", "id"])
    # A ZIP code with more rows than a sheet holds has several files; the first names them all.
    written = written.groupBy(F.regexp_replace("file_name", r"\.part\d+\.xlsx$", ".xlsx").alias("file_name")).agg(
        F.sum("rows").alias("rows"))
    zips = rows.select("postalCode", "file_name").distinct()
    return zips.join(written, "file_name").select("postalCode", "file_name", "rows")


def run_inventory_export_by_zip(spark: SparkSession, root: str) -> DataFrame:
    return stored(inventory_export_by_zip(read_table(spark, root, "inventory"), f"{export_dir(spark)}/by-zip"),
                  "inventory-by-zip")


ORGANIZATION_SHEET = SheetSpec("Organization", ORGANIZATION_COLUMNS, ORGANIZATION_HEADERS)
PERSON_SHEET = SheetSpec("Person", PERSON_COLUMNS, PERSON_HEADERS)
PARTY_SHEETS = [ORGANIZATION_SHEET, PERSON_SHEET]


def dated_name(stem: str, run_date: datetime.date | None = None) -> str:
    return f"{stem}-{(run_date or datetime.date.today()).isoformat()}.xlsx"


def export_party_workbook(party_rows: DataFrame, target: str, run_date: datetime.date | None = None) -> DataFrame:
    """Write both buyer sheets into 'party-import-<date>.xlsx' (Organization
    sorted by legal name, then Person)."""
    return export_workbooks(party_rows, target, PARTY_SHEETS, file_name=dated_name("party-import", run_date),
                            sheet_col="sheet", order_by=["legal_name"])


def export_property_import(rows: DataFrame, target: str, run_date: datetime.date | None = None) -> DataFrame:
    """Write the property import sheet into 'property-import-<date>.xlsx'."""
    spec = SheetSpec(PROPERTY_SHEET_NAME, PROPERTY_COLUMNS, PROPERTY_HEADERS)
    return export_workbooks(rows, target, [spec], file_name=dated_name("property-import", run_date))


def write_person_import(spark: SparkSession, root: str) -> DataFrame:
    """Write the individual buyers' sheet and return its rows."""
    rows = stored(run_person_import(spark, root), "person-import")
    export_workbooks(rows, export_dir(spark), [PERSON_SHEET], file_name=dated_name("person-import")).collect()
    return rows


def write_organization_import(spark: SparkSession, root: str) -> DataFrame:
    """Write the organization buyers' sheet and return its rows by legal name."""
    rows = stored(run_organization_import(spark, root), "organization-import")
    export_workbooks(rows, export_dir(spark), [ORGANIZATION_SHEET], file_name=dated_name("organization-import"),
                     order_by=["legal_name"]).collect()
    return sort_organizations(rows)


def write_party_import(spark: SparkSession, root: str) -> DataFrame:
    """Write the workbook of both buyer sheets and return their rows."""
    rows = stored(run_party_import(spark, root), "party-import")
    export_party_workbook(rows, export_dir(spark)).collect()
    return rows


def write_property_import(spark: SparkSession, root: str) -> DataFrame:
    """Write the property import workbook of the load batch and return its rows."""
    rows = stored(run_property_import(spark, root), "property-import")
    export_property_import(rows, export_dir(spark)).collect()
    return rows


def import_csv_batch(spark: SparkSession, csv_path: str, parcels: DataFrame, assessments: DataFrame,
                     districts: DataFrame, target: str, site: ImportSite = ImportSite()) -> DataFrame:
    """From a CSV load batch to the property import workbook; returns the sheet's rows."""
    batch = load_csv_batch(spark, csv_path)
    rows = stored(property_import(batch, parcels, assessments, districts, site), "property-import")
    export_property_import(rows, target).collect()
    return rows
