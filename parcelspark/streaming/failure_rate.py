"""Service health per endpoint and hour, computed as responses stream in.

A windowed streaming aggregation keyed by (endpoint, hour).  Without a
watermark every window stays open, so a response arriving late still counts
in its own hour; the state holds one row per endpoint and hour, which stays
small.  A watermark can be set to bound the state when very late rows may
be dropped.  Each micro-batch writes the full table under its batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.sources.responses import decode_responses
from parcelspark.streaming.common import list_batches, read_stream, run_until_caught_up, write_batch_once


def hourly_health(decoded: DataFrame, watermark: str | None = None) -> DataFrame:
    """Responses, rejects and their ratio per endpoint and hour.  A reject is
    what the reject report lists; raw image views only count with a status
    of 400 or above."""
    o, code = F.col("outcome"), F.col("status_code")
    generic = (o.isin("reject", "bytes") | (o == "failure") | ((o == "json") & (code >= 400))
               | ((o == "json") & (code < 400) & ~F.col("success").eqNullSafe(True)))
    reject = F.when(F.col("endpoint") == "image/view", code >= 400).otherwise(generic)
    df = decoded.withColumn("_reject", reject.cast("long"))
    if watermark:
        df = df.withWatermark("requested_at", watermark)
    return (df.groupBy("endpoint", F.window("requested_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("responses"), F.sum("_reject").alias("rejects"))
            .select("endpoint", F.col("w.start").alias("hour_start"), "responses", "rejects",
                    (F.col("rejects") / F.col("responses")).alias("reject_rate")))


def start_failure_rate(spark: SparkSession, source: str, checkpoint: str, output: str, once: bool = True,
                       watermark: str | None = None, max_files_per_trigger: int | None = None):
    schema = spark.read.parquet(source).schema
    stream = read_stream(spark, source, schema, max_files_per_trigger)
    table = hourly_health(decode_responses(stream), watermark)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, f"{output}/batch={batch_id}")

    run_until_caught_up(table.writeStream.outputMode("complete").foreachBatch(publish)
                        .option("checkpointLocation", f"{checkpoint}/health"), once)


def current_failure_rates(spark: SparkSession, output: str) -> DataFrame:
    batches = list_batches(spark, output)
    if not batches:
        return spark.createDataFrame([], "endpoint string, hour_start timestamp, responses long, "
                                         "rejects long, reject_rate double")
    return spark.read.parquet(batches[-1])
