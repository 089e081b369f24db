"""Parcel batch jobs: staging, parcel and assessment records, batch checks
and counter-book statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelspark.functions.text import acquisition_date, assessment_year, sold_date
from parcelspark.operators.skew import salted_left_join
from parcelspark.sources.csv_batch import BATCH_COLUMNS, bind_by_position, replace_staging
from parcelspark.sources.tables import read_table

# Assessment year the import reports, and the deed year counted as an acquisition.
ASSESSMENT_YEAR = 2017
STAGING_TABLE = "property_load_staging"


def stage_property_batch(batch: DataFrame, name: str = STAGING_TABLE) -> DataFrame:
    """Bind the batch to its text schema and make it the staging table."""
    return replace_staging(bind_by_position(batch, BATCH_COLUMNS), name)


def run_stage_property_batch(spark: SparkSession, root: str) -> DataFrame:
    return stage_property_batch(read_table(spark, root, "property_load"))


STAGE_PROPERTY_BATCH_SQL = """
SELECT parcel, property_status, property_class, inventory_type, tag FROM property_load
"""


def join_parcel_records(batch: DataFrame, parcels: DataFrame, assessments: DataFrame) -> DataFrame:
    """Batch rows left-joined to parcels by parcel number, then to assessments
    by the *parcel table's* number, so an unknown parcel gets no assessment.
    Repeated assessments count once; equal rows of a hot parcel could not be spread.

    The assessment join is salted for hot parcel numbers (a condominium
    master parcel can hold a large share of the counter book).
    """
    b = batch.select(F.col("parcel").alias("batch_parcel"), F.col("property_status"),
                     F.col("property_class"), F.col("inventory_type"), F.col("tag"))
    p = parcels.select(F.col("parcel_c"), F.col("streetAddress").alias("street_address"),
                       F.col("zipcode"), F.col("estsqft"))
    a = assessments.select(F.col("Parcel_Number"), F.col("Legal_Description"), F.col("Deed_Date"),
                           F.col("Gross_Value"))
    # Only the batch's part of the county-wide assessments goes on to the join and its search for hot keys.
    a = a.join(b.select(F.col("batch_parcel").alias("Parcel_Number")).distinct(), "Parcel_Number", "left_semi").distinct()
    bp = b.join(p, b.batch_parcel == p.parcel_c, "left")
    return salted_left_join(bp, a, "parcel_c", "Parcel_Number")


def parcel_records(batch: DataFrame, parcels: DataFrame, assessments: DataFrame,
                   year: int = ASSESSMENT_YEAR) -> DataFrame:
    """Batch rows with parcel and assessment fields and derived dates, distinct."""
    j = join_parcel_records(batch, parcels, assessments)
    status, deed, gross = F.col("property_status"), F.col("Deed_Date"), F.col("Gross_Value")
    return j.select(
        F.col("parcel_c").alias("parcel_number"), "batch_parcel", "property_status", "property_class",
        "inventory_type", "tag", "street_address", "zipcode", "estsqft",
        F.col("Legal_Description").alias("legal_description"),
        gross.alias("current_assessment"),
        acquisition_date(status, deed, year).alias("acquisition_date"),
        sold_date(status, deed).alias("sold_date"),
        assessment_year(gross, year).alias("assessment_year"),
    ).distinct()


def run_parcel_records(spark: SparkSession, root: str) -> DataFrame:
    return parcel_records(*(read_table(spark, root, t) for t in ("property_load", "parcels", "assessments")))


PARCEL_RECORDS_SQL = """
SELECT DISTINCT p.parcel_c AS parcel_number, r.parcel AS batch_parcel, r.property_status,
  r.property_class, r.inventory_type, r.tag, p.streetAddress AS street_address, p.zipcode, p.estsqft,
  c.Legal_Description AS legal_description, c.Gross_Value AS current_assessment,
  CASE WHEN r.property_status <> 'Sold' AND year(c.Deed_Date) = 2017 THEN strftime(c.Deed_Date, '%m/%d/%Y') END AS acquisition_date,
  CASE WHEN r.property_status = 'Sold' THEN strftime(c.Deed_Date, '%m/%d/%Y') END AS sold_date,
  CASE WHEN c.Gross_Value IS NOT NULL THEN '2017' END AS assessment_year
FROM property_load r
LEFT JOIN parcels p ON p.parcel_c = r.parcel
LEFT JOIN assessments c ON c.Parcel_Number = p.parcel_c
"""


def unmatched_batch_parcels(batch: DataFrame, parcels: DataFrame) -> DataFrame:
    """Batch parcel values (NULL as one group) matching no county parcel."""
    counts = batch.groupBy("parcel").agg(F.count(F.lit(1)).alias("batch_rows"))
    known = parcels.select(F.col("parcel_c")).filter(F.col("parcel_c").isNotNull()).distinct()
    return counts.join(known, counts.parcel == known.parcel_c, "left_anti")


def run_unmatched_batch_parcels(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_batch_parcels(read_table(spark, root, "property_load"),
                                   read_table(spark, root, "parcels"))


UNMATCHED_BATCH_PARCELS_SQL = """
SELECT parcel, count(*) AS batch_rows FROM property_load r
WHERE parcel IS NULL OR NOT EXISTS (SELECT 1 FROM parcels p WHERE p.parcel_c = r.parcel)
GROUP BY parcel
"""


def duplicate_parcel_numbers(parcels: DataFrame) -> DataFrame:
    """Parcel numbers on two or more parcel rows, with their distinct outlines."""
    g = F.col("geom_wkt")
    return (parcels.filter(F.col("parcel_c").isNotNull()).groupBy("parcel_c").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_distinct(g) + F.max(g.isNull().cast("int"))).alias("distinct_outlines"))
        .filter(F.col("rows") >= 2))


def run_duplicate_parcel_numbers(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_parcel_numbers(read_table(spark, root, "parcels"))


DUPLICATE_PARCEL_NUMBERS_SQL = """
SELECT parcel_c, count(*) AS rows,
       count(DISTINCT geom_wkt) + max(CASE WHEN geom_wkt IS NULL THEN 1 ELSE 0 END) AS distinct_outlines
FROM parcels WHERE parcel_c IS NOT NULL GROUP BY parcel_c HAVING count(*) >= 2
"""


def top_assessed_parcels(assessments: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` parcel numbers with the most assessment rows (a top-k report)."""
    order = [F.col("rows").desc(), F.col("Parcel_Number").asc()]
    top = (assessments.filter(F.col("Parcel_Number").isNotNull()).groupBy("Parcel_Number")
           .agg(F.count(F.lit(1)).alias("rows")).orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "Parcel_Number", "rows")


def run_top_assessed_parcels(spark: SparkSession, root: str) -> DataFrame:
    return top_assessed_parcels(read_table(spark, root, "assessments"))


TOP_ASSESSED_PARCELS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, Parcel_Number) AS INTEGER) AS rank,
       Parcel_Number, count(*) AS rows
FROM assessments WHERE Parcel_Number IS NOT NULL GROUP BY Parcel_Number
QUALIFY rank <= 20
"""

QUANTILE_ACCURACY = 10000


def assessment_value_quantiles(assessments: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of gross value per deed year (mergeable sketches)."""
    v = F.col("Gross_Value")
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return (assessments.filter(F.col("Deed_Date").isNotNull() & v.isNotNull())
            .groupBy(F.year("Deed_Date").alias("deed_year"))
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select(F.col("deed_year").cast("int"), "rows",
                    F.col("_q")[0].cast("decimal(18,2)").alias("q1"),
                    F.col("_q")[1].cast("decimal(18,2)").alias("median"),
                    F.col("_q")[2].cast("decimal(18,2)").alias("q3")))


def run_assessment_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return assessment_value_quantiles(read_table(spark, root, "assessments"))

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.005


def distinct_parcels_estimate(assessments: DataFrame, parcels: DataFrame,
                              rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact row counts and approximate distinct parcel numbers of both tables."""
    def one(df, col, source):
        return df.agg(F.lit(source).alias("source"), F.count(F.lit(1)).alias("rows"),
                      F.approx_count_distinct(col, rsd).alias("distinct_estimate"))
    return one(assessments, "Parcel_Number", "assessments").unionByName(one(parcels, "parcel_c", "parcels"))


def run_distinct_parcels_estimate(spark: SparkSession, root: str) -> DataFrame:
    return distinct_parcels_estimate(read_table(spark, root, "assessments"),
                                     read_table(spark, root, "parcels"))


# Width of a county parcel number; batch values that lost leading zeros are padded back to it.
PARCEL_NUMBER_DIGITS = 9


def parcel_import_rejects(batch: DataFrame, parcels: DataFrame, digits: int = PARCEL_NUMBER_DIGITS) -> DataFrame:
    """Batch parcel values that match no county parcel, with a correction
    when the value, trimmed of blanks and padded with leading zeros, names
    exactly one county parcel number.

    reason: 'null', 'empty', 'fixable' (suggested_parcel set) or 'not_found'.
    """
    counts = batch.groupBy("parcel").agg(F.count(F.lit(1)).alias("batch_rows"))
    known = parcels.select("parcel_c").filter(F.col("parcel_c").isNotNull()).distinct()
    unmatched = counts.join(known, counts.parcel == known.parcel_c, "left_anti")
    trimmed = F.trim(F.col("parcel"))
    normalized = F.when(trimmed.rlike(r"^[0-9]+$") & (F.length(trimmed) <= digits),
                        F.lpad(trimmed, digits, "0"))
    cand = unmatched.withColumn("normalized", normalized)
    fixed = cand.join(known.withColumnRenamed("parcel_c", "suggested_parcel"),
                      cand.normalized == F.col("suggested_parcel"), "left")
    reason = (F.when(F.col("parcel").isNull(), "null")
              .when(trimmed == "", "empty")
              .when(F.col("suggested_parcel").isNotNull(), "fixable")
              .otherwise("not_found"))
    return fixed.select("parcel", "batch_rows", "normalized", "suggested_parcel", reason.alias("reason"))


def run_parcel_import_rejects(spark: SparkSession, root: str) -> DataFrame:
    return parcel_import_rejects(read_table(spark, root, "property_load"), read_table(spark, root, "parcels"))


PARCEL_IMPORT_REJECTS_SQL = """
WITH counts AS (SELECT parcel, count(*) AS batch_rows FROM property_load GROUP BY parcel),
known AS (SELECT DISTINCT parcel_c FROM parcels WHERE parcel_c IS NOT NULL),
unmatched AS (SELECT * FROM counts c WHERE parcel IS NULL OR NOT EXISTS (SELECT 1 FROM known k WHERE k.parcel_c = c.parcel)),
cand AS (SELECT *, CASE WHEN regexp_full_match(trim(parcel), '[0-9]+') AND length(trim(parcel)) <= 9
                        THEN lpad(trim(parcel), 9, '0') END AS normalized FROM unmatched)
SELECT c.parcel, c.batch_rows, c.normalized, k.parcel_c AS suggested_parcel,
  CASE WHEN c.parcel IS NULL THEN 'null' WHEN trim(c.parcel) = '' THEN 'empty'
       WHEN k.parcel_c IS NOT NULL THEN 'fixable' ELSE 'not_found' END AS reason
FROM cand c LEFT JOIN known k ON k.parcel_c = c.normalized
"""
