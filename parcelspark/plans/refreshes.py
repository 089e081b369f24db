"""The history of the public inventory: every refresh of the export, replayed
from the stored responses, and what changed from one successful refresh to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelspark.functions.geometry import let
from parcelspark.operators.ordered import carry_forward
from parcelspark.operators.search import with_global_position
from parcelspark.plans.responses import PROPERTY_RECORD_FIELDS, PUBLISHED_ENDPOINT
from parcelspark.session import stored
from parcelspark.sources.responses import decode_responses, delivers_records, successful_responses
from parcelspark.sources.tables import read_table

ORDER = ("requested_at", "response_id")


def inventory_refresh_log(responses: DataFrame) -> DataFrame:
    """One row per refresh: did it replace the export ('written') or not ('kept'),
    how many records it brought, and whose records the export held afterwards."""
    decoded = decode_responses(responses.filter(F.col("endpoint") == PUBLISHED_ENDPOINT))
    written = delivers_records()
    log = decoded.select(*ORDER, F.when(written, "written").otherwise("kept").alias("action"),
                         F.when(written, F.coalesce("row_count", F.lit(0))).cast("int").alias("row_count"))
    log = carry_forward(log, ORDER, F.when(F.col("action") == "written", F.col("response_id")), "current_response_id")
    return log.select("response_id", "requested_at", "action", "row_count", "current_response_id")


def snapshots(responses: DataFrame) -> DataFrame:
    """The successful refreshes with their records: response_id, requested_at and
    ``items``, an array of the records' position, id, asking price and status."""
    ok = successful_responses(decode_responses(responses.filter(F.col("endpoint") == PUBLISHED_ENDPOINT)))

    def typed(text, position):
        return let(F.try_parse_json(text), lambda record: F.struct(position.alias("position"), *[
            F.try_variant_get(record, f"$.{name}", PROPERTY_RECORD_FIELDS[name]).alias(name)
            for name in ("id", "askingPrice", "currentStatus")]))
    return ok.select(*ORDER, F.transform("records", typed).alias("items"))


def published_inventory_changes(responses: DataFrame) -> DataFrame:
    """Properties added, removed, repriced or given another status by each
    successful refresh, against the one before it.

    Every record goes to its own snapshot and, as the earlier state, to the next;
    the two meet by snapshot and property, so no snapshot is compared as a whole
    in one task.  If a snapshot repeats an id, its first record counts.
    """
    kept = stored(snapshots(responses), "snapshots")
    steps = stored(carry_forward(kept.select(*ORDER), ORDER, F.col("response_id"), "previous_id", before=True)
                   .filter("previous_id IS NOT NULL").select("response_id", "previous_id"), "steps")
    items = kept.select(F.col("response_id").alias("holder"), F.explode("items").alias("item")).filter("item.id IS NOT NULL")
    later = items.join(steps, F.col("holder") == F.col("response_id")).select(
        "response_id", "item.id", F.col("item").alias("new"), F.lit(None).cast(items.schema["item"].dataType).alias("old"))
    earlier = items.join(steps, F.col("holder") == F.col("previous_id")).select(
        "response_id", "item.id", F.lit(None).cast(items.schema["item"].dataType).alias("new"), F.col("item").alias("old"))
    # The least struct is the record with the least position.
    both = later.unionByName(earlier).groupBy("response_id", "id").agg(F.min("old").alias("old"), F.min("new").alias("new"))
    differs = (~F.col("old.askingPrice").eqNullSafe(F.col("new.askingPrice"))
               | ~F.col("old.currentStatus").eqNullSafe(F.col("new.currentStatus")))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(differs, "changed"))
    return both.withColumn("change", change).filter("change IS NOT NULL").select(
        "response_id", F.col("id").alias("property_id"), "change",
        F.col("old.askingPrice").alias("old_price"), F.col("new.askingPrice").alias("new_price"),
        F.col("old.currentStatus").alias("old_status"), F.col("new.currentStatus").alias("new_status"))


def listing_periods(responses: DataFrame) -> DataFrame:
    """Every unbroken period in which successive snapshots list a property.

    Snapshots are numbered in order; as long as a property stays listed, the number
    less the property's own count of snapshots does not change.
    """
    kept = stored(snapshots(responses), "snapshots")
    numbers = stored(with_global_position(kept.select(*ORDER), [F.col(c) for c in ORDER], "number"), "snapshot-numbers")
    items = (kept.select("response_id", F.explode("items").alias("item")).filter("item.id IS NOT NULL")
             .groupBy("response_id", F.col("item.id").alias("property_id")).agg(F.min("item").alias("item"))
             .join(numbers, "response_id"))
    own = Window.partitionBy("property_id").orderBy("number")
    periods = (items.withColumn("period", F.col("number") - F.row_number().over(own)).groupBy("property_id", "period").agg(
        F.min(F.struct("number", "response_id", "requested_at")).alias("first"), F.max("number").alias("last"),
        F.count(F.lit(1)).alias("snapshots"), F.min_by("item.askingPrice", "number").alias("first_price"),
        F.max_by("item.askingPrice", "number").alias("last_price")))
    after = numbers.select((F.col("number") - 1).alias("last"), F.col("requested_at").alias("unlisted_at"))
    return periods.join(after, "last", "left").select(
        "property_id", F.col("first.response_id").alias("first_response_id"), F.col("first.requested_at").alias("listed_at"),
        "unlisted_at", "snapshots", "first_price", "last_price")


def run_listing_periods(spark: SparkSession, root: str) -> DataFrame:
    return listing_periods(read_table(spark, root, "api_responses"))


def run_published_inventory_changes(spark: SparkSession, root: str) -> DataFrame:
    return published_inventory_changes(read_table(spark, root, "api_responses"))
