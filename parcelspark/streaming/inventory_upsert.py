"""One current inventory record per parcel number, upserted as updates arrive.

A streaming aggregation keeps, per parcel number, the row with the greatest
(updatedAt, id); a late update with an older timestamp never wins.  In
update mode each micro-batch emits only the parcel numbers it touched, and
these are merged into the target table, which rewrites only the buckets they
fall in.  A replayed batch merges to the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.sinks.keyed_table import merge_into_table, read_keyed_table
from parcelspark.streaming.common import read_stream, run_until_caught_up

UPSERT_COLUMNS = ("parcelNumber", "id", "propertyAddress1", "postalCode", "currentStatus", "askingPrice",
                  "published", "buyer_application_id", "updatedAt")


def latest_per_parcel(updates: DataFrame) -> DataFrame:
    keyed = updates.filter(F.col("parcelNumber").isNotNull() & (F.col("parcelNumber") != ""))
    rest = [c for c in UPSERT_COLUMNS if c not in ("parcelNumber", "updatedAt", "id")]
    best = keyed.groupBy("parcelNumber").agg(F.max(F.struct("updatedAt", "id", *rest)).alias("r"))
    return best.select("parcelNumber", *[F.col(f"r.{c}").alias(c) for c in UPSERT_COLUMNS if c != "parcelNumber"])


def start_inventory_upsert(spark: SparkSession, source: str, checkpoint: str, output: str, once: bool = True,
                           max_files_per_trigger: int | None = None):
    schema = spark.read.parquet(source).schema
    stream = read_stream(spark, source, schema, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_table(batch.select(*UPSERT_COLUMNS), f"{output}/table", "parcelNumber",
                         lambda standing, incoming: latest_per_parcel(standing.unionByName(incoming))
                         .select(*UPSERT_COLUMNS))

    run_until_caught_up(latest_per_parcel(stream).writeStream.outputMode("update").foreachBatch(merge)
                        .option("checkpointLocation", f"{checkpoint}/upsert"), once)


def current_inventory(spark: SparkSession, output: str) -> DataFrame:
    """The target table: the newest row per parcel number."""
    return read_keyed_table(spark, f"{output}/table",
                            "parcelNumber string, id long, propertyAddress1 string, postalCode string, "
                            "currentStatus string, askingPrice decimal(18,2), published string, "
                            "buyer_application_id long, updatedAt timestamp")
