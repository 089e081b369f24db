"""Inventory jobs: the public inventory sheet, searches, pages and summaries.

The service's search (criteria, sort, page, limit) becomes a filter pushed
into the Parquet scan plus a top-k.  Summaries are grouped aggregates whose
partial (map-side) aggregation keeps a hot ZIP code from landing whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.operators.search import (
    DEFAULT_PAGE_LIMIT, PUBLIC_SORT, filter_all_criteria, filter_criteria, page_results,
    preview_featured, select_fields,
)
from parcelspark.sources.tables import read_table

# Public inventory sheet: (output column, inventory field); written headers below.
INVENTORY_SHEET_FIELDS = (
    ("parcel", "parcelNumber"),
    ("street_address", "propertyAddress1"),
    ("zip_code", "postalCode"),
    ("property_class", "propertyClass"),
    ("neighborhood", "neighborhood"),
    ("price", "askingPrice"),
    ("zoning", "zonedAs"),
    ("parcel_size", "parcelSquareFootage"),
    ("status", "currentStatus"),
)
# Sheet headers of the public inventory export, in column order.
INVENTORY_SHEET_HEADERS = (
    "Parcel", "Street Address", "ZIP Code", "Property Class", "Neighborhood",
    "Price", "Zoning", "Parcel Size", "Status",
)
INVENTORY_SHEET_NAME = "Landbank Inventory"
INVENTORY_FILE_NAME = "Inventory-Export.xlsx"

INVENTORY_COLUMNS = (
    "id", "parcelNumber", "propertyAddress1", "postalCode", "propertyClass", "neighborhood",
    "askingPrice", "zonedAs", "parcelSquareFootage", "currentStatus", "published", "featured",
    "active", "inventoryType", "buyer_application_id", "updatedAt",
)


def published(inventory: DataFrame) -> DataFrame:
    """Rows whose ``published`` flag is exactly 'Yes'."""
    return filter_criteria(inventory, "published", "Yes")


def published_inventory(inventory: DataFrame, limit: int | None = DEFAULT_PAGE_LIMIT) -> DataFrame:
    """First ``limit`` published properties in the public sort, as the sheet's nine columns."""
    page = page_results(published(inventory), PUBLIC_SORT, page=1, limit=limit)
    return page.select(F.col("position").cast("int").alias("position"),
                       *[F.col(src).alias(dst) for dst, src in INVENTORY_SHEET_FIELDS])


def run_published_inventory(spark: SparkSession, root: str) -> DataFrame:
    return published_inventory(read_table(spark, root, "inventory"))


PUBLISHED_INVENTORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY postalCode ASC NULLS LAST, propertyAddress1 ASC NULLS LAST, id) AS INTEGER) AS position,
       parcelNumber AS parcel, propertyAddress1 AS street_address, postalCode AS zip_code,
       propertyClass AS property_class, neighborhood, askingPrice AS price, zonedAs AS zoning,
       parcelSquareFootage AS parcel_size, currentStatus AS status
FROM inventory WHERE published = 'Yes'
QUALIFY position <= 5000
"""


def inventory_pages(inventory: DataFrame, page_size: int = DEFAULT_PAGE_LIMIT) -> DataFrame:
    """Every published property ranked in the public sort, with page numbers.

    The rank is computed over the range-partitioned sort (no single-task
    window), so it scales with the number of published rows.
    """
    ranked = page_results(published(inventory), PUBLIC_SORT, limit=None)
    pos = F.col("position")
    return ranked.select(
        pos.cast("long").alias("position"),
        (F.floor((pos - 1) / page_size) + 1).cast("int").alias("page"),
        (F.pmod(pos - 1, F.lit(page_size)) + 1).cast("int").alias("page_position"),
        "id", "parcelNumber", "propertyAddress1", "postalCode", "propertyClass", "neighborhood",
        "askingPrice", "zonedAs", "parcelSquareFootage", "currentStatus")


def run_inventory_pages(spark: SparkSession, root: str) -> DataFrame:
    return inventory_pages(read_table(spark, root, "inventory"))


INVENTORY_PAGES_SQL = """
WITH r AS (
  SELECT row_number() OVER (ORDER BY postalCode ASC NULLS LAST, propertyAddress1 ASC NULLS LAST, id) AS position, *
  FROM inventory WHERE published = 'Yes')
SELECT CAST(position AS BIGINT) AS position, CAST((position - 1) // 5000 + 1 AS INTEGER) AS page,
       CAST((position - 1) % 5000 + 1 AS INTEGER) AS page_position,
       id, parcelNumber, propertyAddress1, postalCode, propertyClass, neighborhood, askingPrice,
       zonedAs, parcelSquareFootage, currentStatus
FROM r
"""

# The land-bank search's criteria: active, published land-bank properties.
LANDBANK_CRITERIA = (
    {"name": "active", "value": "Yes", "operator": "EQUALS"},
    {"name": "published", "value": "Yes", "operator": "EQUALS"},
    {"name": "inventoryType", "value": "Land Bank", "operator": "EQUALS"},
)


def landbank_search(inventory: DataFrame, criteria=LANDBANK_CRITERIA, sort=PUBLIC_SORT,
                    page: int = 1, limit: int | None = DEFAULT_PAGE_LIMIT) -> DataFrame:
    """The service's property search: AND of criteria, sorted, one page."""
    hits = filter_all_criteria(inventory.select(*INVENTORY_COLUMNS), criteria)
    out = page_results(hits, sort, page=page, limit=limit)
    return out.select(F.col("position").cast("int").alias("position"), *INVENTORY_COLUMNS)


def run_landbank_search(spark: SparkSession, root: str) -> DataFrame:
    return landbank_search(read_table(spark, root, "inventory"))


LANDBANK_SEARCH_SQL = """
SELECT CAST(row_number() OVER (ORDER BY postalCode ASC NULLS LAST, propertyAddress1 ASC NULLS LAST, id) AS INTEGER) AS position,
       id, parcelNumber, propertyAddress1, postalCode, propertyClass, neighborhood, askingPrice, zonedAs,
       parcelSquareFootage, currentStatus, published, featured, active, inventoryType,
       buyer_application_id, updatedAt
FROM inventory WHERE active = 'Yes' AND published = 'Yes' AND inventoryType = 'Land Bank'
QUALIFY position <= 5000
"""


def featured_preview(inventory: DataFrame, limit: int = 10) -> DataFrame:
    """The first ``limit`` featured properties by id, all columns."""
    out = preview_featured(inventory.select(*INVENTORY_COLUMNS), limit)
    return out.select(F.col("position").cast("int").alias("position"), *INVENTORY_COLUMNS)


def run_featured_preview(spark: SparkSession, root: str) -> DataFrame:
    return featured_preview(read_table(spark, root, "inventory"))


FEATURED_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS position, id, parcelNumber, propertyAddress1,
       postalCode, propertyClass, neighborhood, askingPrice, zonedAs, parcelSquareFootage, currentStatus,
       published, featured, active, inventoryType, buyer_application_id, updatedAt
FROM inventory WHERE featured = 'Yes'
QUALIFY position <= 10
"""


def inventory_by_zip(inventory: DataFrame) -> DataFrame:
    """Per ZIP code: properties, priced properties, price range and total."""
    price = F.col("askingPrice")
    return (published(inventory).groupBy("postalCode").agg(
        F.count(F.lit(1)).alias("properties"),
        F.count(price).alias("priced"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.sum(price).cast("decimal(28,2)").alias("total_price")))


def run_inventory_by_zip(spark: SparkSession, root: str) -> DataFrame:
    return inventory_by_zip(read_table(spark, root, "inventory"))


INVENTORY_BY_ZIP_SQL = """
SELECT postalCode, count(*) AS properties, count(askingPrice) AS priced, min(askingPrice) AS min_price,
       max(askingPrice) AS max_price, CAST(sum(askingPrice) AS DECIMAL(28,2)) AS total_price
FROM inventory WHERE published = 'Yes' GROUP BY postalCode
"""

# Relative rank error of the quantile sketch: 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10000


def asking_price_quantiles(inventory: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile asking price per ZIP code.

    ``percentile_approx`` keeps a mergeable sketch per group, built map-side,
    so a large ZIP code never gathers its rows in one task.
    """
    price = F.col("askingPrice")
    q = F.percentile_approx(price, [0.5, 0.9], accuracy)
    return (published(inventory).filter(price.isNotNull())
            .groupBy("postalCode")
            .agg(F.count(F.lit(1)).alias("priced"), q.alias("_q"))
            .select("postalCode", "priced",
                    F.col("_q")[0].cast("decimal(18,2)").alias("median_price"),
                    F.col("_q")[1].cast("decimal(18,2)").alias("p90_price")))


def run_asking_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return asking_price_quantiles(read_table(spark, root, "inventory"))


def inventory_status_by_neighborhood(inventory: DataFrame) -> DataFrame:
    """Property counts per (neighborhood, status), with published and sold counts."""
    return inventory.groupBy("neighborhood", "currentStatus").agg(
        F.count(F.lit(1)).alias("properties"),
        F.count(F.when(F.col("published") == "Yes", 1)).alias("published"),
        F.count("buyer_application_id").alias("sold_to_buyer"))


def run_inventory_status_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    return inventory_status_by_neighborhood(read_table(spark, root, "inventory"))


INVENTORY_STATUS_BY_NEIGHBORHOOD_SQL = """
SELECT neighborhood, currentStatus, count(*) AS properties,
       count(CASE WHEN published = 'Yes' THEN 1 END) AS published,
       count(buyer_application_id) AS sold_to_buyer
FROM inventory GROUP BY neighborhood, currentStatus
"""


def property_summaries(inventory: DataFrame, images: DataFrame) -> DataFrame:
    """Summary records of every property owning at least one photo."""
    owners = images.filter(F.col("ownerType") == "PROPERTY").select(F.col("ownerId").alias("id"))
    return (inventory.join(owners, "id", "left_semi")
            .select("id", "parcelNumber", "propertyAddress1", "postalCode", "propertyClass",
                    "currentStatus", "askingPrice"))


def run_property_summaries(spark: SparkSession, root: str) -> DataFrame:
    return property_summaries(read_table(spark, root, "inventory"),
                              read_table(spark, root, "property_images"))


PROPERTY_SUMMARIES_SQL = """
SELECT id, parcelNumber, propertyAddress1, postalCode, propertyClass, currentStatus, askingPrice
FROM inventory WHERE id IN (SELECT ownerId FROM property_images WHERE ownerType = 'PROPERTY')
"""


def requested_property_ids(responses: DataFrame) -> DataFrame:
    """Distinct integer ``propertyId`` values of stored property-detail requests."""
    v = F.try_variant_get(F.try_parse_json("request_params"), "$.propertyId", "variant")
    return (responses.filter(F.col("endpoint") == "property/get")
            .select(F.when(F.schema_of_variant(v) == "BIGINT", F.try_variant_get(v, "$", "bigint"))
                    .alias("id"))
            .filter(F.col("id").isNotNull()))


def property_details(inventory: DataFrame, responses: DataFrame) -> DataFrame:
    """Full inventory records of every property requested by a detail lookup."""
    return (inventory.select(*INVENTORY_COLUMNS)
            .join(requested_property_ids(responses), "id", "left_semi"))


def run_property_details(spark: SparkSession, root: str) -> DataFrame:
    return property_details(read_table(spark, root, "inventory"),
                            read_table(spark, root, "api_responses"))


PROPERTY_DETAILS_SQL = """
SELECT id, parcelNumber, propertyAddress1, postalCode, propertyClass, neighborhood, askingPrice, zonedAs,
       parcelSquareFootage, currentStatus, published, featured, active, inventoryType,
       buyer_application_id, updatedAt
FROM inventory WHERE id IN (
  SELECT CAST(json_extract(request_params, '$.propertyId') AS BIGINT) FROM api_responses
  WHERE endpoint = 'property/get' AND json_valid(request_params)
    AND json_type(request_params, '$.propertyId') IN ('BIGINT', 'UBIGINT'))
"""


def _norm_address(c):
    return F.lower(F.trim(c))


def inventory_without_parcel(inventory: DataFrame, parcels: DataFrame) -> DataFrame:
    """Inventory rows whose parcel number is missing, unknown, or whose address
    matches no parcel row of that number."""
    known = parcels.filter(F.col("parcel_c").isNotNull()).select(
        F.col("parcel_c").alias("_pn")).distinct().withColumn("_known", F.lit(True))
    addresses = (parcels.filter(F.col("parcel_c").isNotNull() & F.col("streetAddress").isNotNull())
                 .select(F.col("parcel_c").alias("_pa"), _norm_address(F.col("streetAddress")).alias("_addr"))
                 .distinct().withColumn("_addr_ok", F.lit(True)))
    inv = inventory.select("id", "parcelNumber", "propertyAddress1")
    joined = (inv.join(known, inv.parcelNumber == known._pn, "left")
              .join(addresses, (inv.parcelNumber == addresses._pa)
                    & (_norm_address(inv.propertyAddress1) == addresses._addr), "left"))
    pn = F.col("parcelNumber")
    reason = (F.when(pn.isNull() | (pn == ""), "no_parcel_number")
              .when(F.col("_known").isNull(), "unknown_parcel")
              .when(F.col("_addr_ok").isNull(), "address_mismatch"))
    return (joined.select("id", "parcelNumber", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def run_inventory_without_parcel(spark: SparkSession, root: str) -> DataFrame:
    return inventory_without_parcel(read_table(spark, root, "inventory"),
                                    read_table(spark, root, "parcels"))


INVENTORY_WITHOUT_PARCEL_SQL = """
SELECT id, parcelNumber, reason FROM (
  SELECT i.id, i.parcelNumber,
    CASE WHEN i.parcelNumber IS NULL OR i.parcelNumber = '' THEN 'no_parcel_number'
         WHEN NOT EXISTS (SELECT 1 FROM parcels p WHERE p.parcel_c = i.parcelNumber) THEN 'unknown_parcel'
         WHEN NOT EXISTS (SELECT 1 FROM parcels p WHERE p.parcel_c = i.parcelNumber
                          AND lower(trim(p.streetAddress)) = lower(trim(i.propertyAddress1))) THEN 'address_mismatch'
    END AS reason
  FROM inventory i) WHERE reason IS NOT NULL
"""
