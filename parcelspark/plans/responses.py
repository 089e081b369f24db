"""Jobs over the stored service responses: decoding, rejects, record rows,
code lists and the public inventory rebuilt from the newest response."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.plans.inventory import INVENTORY_SHEET_FIELDS
from parcelspark.sources.responses import (
    decode_responses as decode, explode_response_rows, rejected_responses, successful_responses,
)
from parcelspark.sources.tables import read_table

PROPERTY_ENDPOINTS = ("property/summary", "property/getPublishedProperties", "property/get")
PUBLISHED_ENDPOINT = "property/getPublishedProperties"
REFERENCE_PREFIX = "referenceData/list/"

# Typed fields of a property record in a service response.
PROPERTY_RECORD_FIELDS = {
    "id": "bigint", "parcelNumber": "string", "propertyAddress1": "string", "postalCode": "string",
    "propertyClass": "string", "neighborhood": "string", "askingPrice": "decimal(18,2)",
    "zonedAs": "string", "parcelSquareFootage": "double", "currentStatus": "string",
}


def decode_responses(responses: DataFrame) -> DataFrame:
    """Each response classified as the client decodes it."""
    return decode(responses).select("response_id", "outcome", "success", "server_response_code",
                                    "row_count", "byte_length")


def run_decode_responses(spark: SparkSession, root: str) -> DataFrame:
    return decode_responses(read_table(spark, root, "api_responses"))


def response_rows(responses: DataFrame) -> DataFrame:
    """Property records of successful property responses, in sent order."""
    ok = successful_responses(decode(responses.filter(F.col("endpoint").isin(*PROPERTY_ENDPOINTS))))
    rows = explode_response_rows(ok, PROPERTY_RECORD_FIELDS)
    return rows.select("response_id", "position", *PROPERTY_RECORD_FIELDS)


def run_response_rows(spark: SparkSession, root: str) -> DataFrame:
    return response_rows(read_table(spark, root, "api_responses"))


def response_rejects(responses: DataFrame) -> DataFrame:
    """Responses (other than raw image views) that deliver no usable records."""
    d = decode(responses.filter(F.col("endpoint") != "image/view"))
    return rejected_responses(d).select("response_id", "endpoint", "status_code", "reason")


def run_response_rejects(spark: SparkSession, root: str) -> DataFrame:
    return response_rejects(read_table(spark, root, "api_responses"))


def latest_successful(decoded: DataFrame, group_cols: list[str]) -> DataFrame:
    """The newest successful response per group (latest requested_at, then
    larger response_id), found with a partial ``max_by`` aggregate so a
    group with many responses is never sorted in one task."""
    ok = successful_responses(decoded)
    order = F.struct("requested_at", "response_id")
    best = ok.groupBy(*group_cols).agg(F.max_by("response_id", order).alias("response_id"))
    return ok.join(best.select("response_id"), "response_id", "left_semi")


def reference_list(responses: DataFrame) -> DataFrame:
    """Current code list per classification from its newest successful lookup."""
    refs = responses.filter(F.col("endpoint").startswith(REFERENCE_PREFIX)).withColumn(
        "classification", F.expr(f"substring(endpoint, {len(REFERENCE_PREFIX) + 1})"))
    latest = latest_successful(decode(refs), ["classification"])
    rows = explode_response_rows(latest, {"code": "string", "label": "string"})
    return rows.select("classification", "position", "code", "label")


def codes_of(codes: DataFrame, classification: str) -> DataFrame:
    """The code list of one classification (from :func:`reference_list` output)."""
    return codes.filter(F.col("classification") == F.lit(classification))


def run_reference_list(spark: SparkSession, root: str) -> DataFrame:
    return reference_list(read_table(spark, root, "api_responses"))


def published_inventory_from_responses(responses: DataFrame) -> DataFrame:
    """The public inventory sheet from the newest successful published-properties response."""
    pub = responses.filter(F.col("endpoint") == PUBLISHED_ENDPOINT).withColumn("_all", F.lit(1))
    latest = latest_successful(decode(pub), ["_all"])
    rows = explode_response_rows(latest, PROPERTY_RECORD_FIELDS)
    return rows.select((F.col("position") + 1).cast("int").alias("position"),
                       *[F.col(src).alias(dst) for dst, src in INVENTORY_SHEET_FIELDS])


def failed_newest_response(responses: DataFrame) -> DataFrame:
    """The newest published-properties response with the reason it delivers
    nothing; no row when it succeeded or there is none."""
    pub = responses.filter(F.col("endpoint") == PUBLISHED_ENDPOINT)
    newest = pub.agg(F.max_by("response_id", F.struct("requested_at", "response_id")).alias("response_id"))
    return response_rejects(pub.join(newest, "response_id", "left_semi"))


def run_published_inventory_from_responses(spark: SparkSession, root: str) -> DataFrame:
    return published_inventory_from_responses(read_table(spark, root, "api_responses"))
