"""Keep the public inventory export current as service responses arrive.

The stream keeps one piece of state: the newest successful
published-properties response seen so far, as a global ``max`` over
(requested_at, response_id) -- so a response arriving after a newer one
never replaces it, whatever the arrival order.  Each micro-batch writes the
current best response; failed responses go to a reject output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.plans.inventory import INVENTORY_SHEET_FIELDS
from parcelspark.plans.responses import PROPERTY_RECORD_FIELDS, PUBLISHED_ENDPOINT
from parcelspark.sources.responses import (
    decode_responses, explode_response_rows, rejected_responses, successful_responses,
)
from parcelspark.streaming.common import (
    list_batches, read_stream, run_until_caught_up, write_batch_once,
)


def start_inventory_snapshot(spark: SparkSession, source: str, checkpoint: str, output: str,
                             once: bool = True, max_files_per_trigger: int | None = None):
    """Run the snapshot stream from ``source`` (stored responses)."""
    schema = spark.read.parquet(source).schema
    stream = read_stream(spark, source, schema, max_files_per_trigger)
    pub = decode_responses(stream.filter(F.col("endpoint") == PUBLISHED_ENDPOINT))
    best = (successful_responses(pub)
            .groupBy(F.lit(1).alias("_all"))
            .agg(F.max(F.struct("requested_at", "response_id", "body")).alias("best")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch.select("best.*"), f"{output}/snapshot/batch={batch_id}")

    run_until_caught_up(best.writeStream.outputMode("complete").foreachBatch(publish)
                        .option("checkpointLocation", f"{checkpoint}/snapshot"), once)
    rejects = rejected_responses(pub).select("response_id", "endpoint", "status_code", "reason", "requested_at")
    run_until_caught_up(rejects.writeStream.format("parquet").option("path", f"{output}/rejects")
                        .option("checkpointLocation", f"{checkpoint}/rejects"), once)


def current_snapshot(spark: SparkSession, output: str) -> DataFrame:
    """The public inventory sheet of the newest successful response so far."""
    batches = list_batches(spark, f"{output}/snapshot")
    fields = "position int, parcel string, street_address string, zip_code string, property_class string, " \
             "neighborhood string, price decimal(18,2), zoning string, parcel_size double, status string"
    if not batches:
        return spark.createDataFrame([], fields)
    best = spark.read.parquet(batches[-1])
    decoded = decode_responses(best.withColumn("status_code", F.lit(200)))
    rows = explode_response_rows(decoded, PROPERTY_RECORD_FIELDS)
    return rows.select((F.col("position") + 1).cast("int").alias("position"),
                       *[F.col(src).alias(dst) for dst, src in INVENTORY_SHEET_FIELDS])
