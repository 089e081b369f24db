"""Comparing the hosted service's properties with a load batch and the county's
parcels: what a batch would change, and which parcel a misnumbered property is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.sources.tables import read_table

# The service's fields that a batch sets, by the batch's column.
BATCH_FIELDS = {"property_status": "currentStatus", "property_class": "propertyClass", "inventory_type": "inventoryType"}

IMPORT_CHANGE_REPORT_SQL = """
WITH batch AS (SELECT DISTINCT parcel, property_status, property_class, inventory_type FROM property_load WHERE parcel <> ''),
service AS (SELECT * FROM inventory WHERE parcelNumber <> ''
            QUALIFY row_number() OVER (PARTITION BY parcelNumber ORDER BY updatedAt DESC, id DESC) = 1)
SELECT coalesce(parcel, parcelNumber) AS parcel, property_status, property_class, inventory_type,
       CASE WHEN parcelNumber IS NULL THEN 'new' WHEN parcel IS NULL THEN 'not_in_batch'
            WHEN property_status IS NOT DISTINCT FROM currentStatus AND property_class IS NOT DISTINCT FROM propertyClass
                 AND inventory_type IS NOT DISTINCT FROM inventoryType THEN 'same' ELSE 'changed' END AS change,
       id AS property_id, currentStatus AS service_status, propertyClass AS service_class,
       inventoryType AS service_inventory_type
FROM batch FULL JOIN service ON parcel = parcelNumber
"""


def import_change_report(batch: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per batch row and per service parcel: 'new', 'changed', 'same' or 'not_in_batch'.

    The service's state of a parcel is its newest inventory row.  Conflicting
    batch rows of one parcel are all reported.
    """
    b = batch.filter("parcel <> ''").select("parcel", *BATCH_FIELDS).distinct()
    fields = F.struct("updatedAt", "id", *BATCH_FIELDS.values())
    s = inventory.filter("parcelNumber <> ''").groupBy("parcelNumber").agg(F.max(fields).alias("now"))
    joined = b.join(s, F.col("parcel") == F.col("parcelNumber"), "full")
    same = F.lit(True)
    for ours, theirs in BATCH_FIELDS.items():
        same = same & F.col(ours).eqNullSafe(F.col(f"now.{theirs}"))
    change = (F.when(F.col("parcelNumber").isNull(), "new").when(F.col("parcel").isNull(), "not_in_batch")
              .when(same, "same").otherwise("changed"))
    return joined.select(F.coalesce("parcel", "parcelNumber").alias("parcel"), *BATCH_FIELDS, change.alias("change"),
                         F.col("now.id").alias("property_id"), F.col("now.currentStatus").alias("service_status"),
                         F.col("now.propertyClass").alias("service_class"),
                         F.col("now.inventoryType").alias("service_inventory_type"))


def run_import_change_report(spark: SparkSession, root: str) -> DataFrame:
    return import_change_report(read_table(spark, root, "property_load"), read_table(spark, root, "inventory"))


PARCEL_MATCH_BY_ADDRESS_SQL = """
WITH asked AS (SELECT *, nullif(lower(regexp_replace(trim(propertyAddress1, ' '), ' +', ' ', 'g')), '') AS street,
                      nullif(left(postalCode, 5), '') AS zip
               FROM inventory WHERE coalesce(parcelNumber, '') = '' OR parcelNumber NOT IN (
                   SELECT parcel_c FROM parcels WHERE parcel_c IS NOT NULL)),
county AS (SELECT parcel_c, nullif(lower(regexp_replace(trim(streetAddress, ' '), ' +', ' ', 'g')), '') AS street,
                  nullif(left(zipcode, 5), '') AS zip FROM parcels)
SELECT id, parcelNumber, propertyAddress1, postalCode, count(DISTINCT parcel_c) AS candidates,
       CASE WHEN count(DISTINCT parcel_c) = 1 THEN min(parcel_c) END AS suggested_parcel
FROM asked LEFT JOIN county ON asked.street = county.street AND coalesce(asked.zip = county.zip, true)
GROUP BY ALL
"""


def _street(address: Column) -> Column:
    """A street address for comparison; NULL if there is none."""
    return F.nullif(F.lower(F.regexp_replace(F.trim(address), " +", " ")), F.lit(""))


def _zip(code: Column) -> Column:
    return F.nullif(F.substring(code, 1, 5), F.lit(""))


def parcel_match_by_address(inventory: DataFrame, parcels: DataFrame) -> DataFrame:
    """Properties without a known parcel number, with the county parcel at their
    street address and ZIP code, if there is exactly one.

    A missing ZIP code matches all.  Instead of joining property and parcel rows,
    parcels are counted per address: all of them, those without a ZIP code, and
    the others by ZIP code.  Each property then meets at most one row of counts,
    however common its address.
    """
    known = parcels.select(F.col("parcel_c").alias("parcelNumber")).filter("parcelNumber <> ''").distinct()
    asked = inventory.select("id", "parcelNumber", "propertyAddress1", "postalCode").join(known, "parcelNumber", "left_anti")
    asked = asked.withColumns({"street": _street(F.col("propertyAddress1")), "zip": _zip(F.col("postalCode"))})

    places = parcels.filter("parcel_c IS NOT NULL").select(
        _street(F.col("streetAddress")).alias("street"), _zip(F.col("zipcode")).alias("zip"), "parcel_c").filter(
        "street IS NOT NULL")
    # A parcel with a row without a ZIP code counts there only.
    each = places.groupBy("street", "parcel_c").agg(F.max(F.col("zip").isNull()).alias("anywhere"),
                                                    F.collect_set("zip").alias("zips"))
    by_street = each.groupBy("street").agg(
        F.count(F.lit(1)).alias("all_n"), F.min("parcel_c").alias("all_parcel"),
        F.count_if("anywhere").alias("open_n"), F.min(F.when(F.col("anywhere"), F.col("parcel_c"))).alias("open_parcel"))
    by_zip = each.filter("NOT anywhere").select("street", "parcel_c", F.explode("zips").alias("zip")).groupBy(
        "street", "zip").agg(F.count(F.lit(1)).alias("zip_n"), F.min("parcel_c").alias("zip_parcel"))

    found = asked.join(by_street, "street", "left").join(by_zip, ["street", "zip"], "left")
    anywhere = F.col("zip").isNull()
    count = F.coalesce(F.when(anywhere, F.col("all_n")).otherwise(
        F.coalesce("open_n", F.lit(0)) + F.coalesce("zip_n", F.lit(0))), F.lit(0))
    parcel = F.when(anywhere, F.col("all_parcel")).otherwise(F.coalesce("open_parcel", "zip_parcel"))
    return found.select("id", "parcelNumber", "propertyAddress1", "postalCode", count.alias("candidates"),
                        F.when(count == 1, parcel).alias("suggested_parcel"))


def run_parcel_match_by_address(spark: SparkSession, root: str) -> DataFrame:
    return parcel_match_by_address(read_table(spark, root, "inventory"), read_table(spark, root, "parcels"))
