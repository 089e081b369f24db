"""Export property photos to files continuously as image records arrive.

Image records stream in; the inventory and the stored bytes are complete
lookup tables joined to each micro-batch.  Files are named by property and
image id, so a replayed batch rewrites the same paths; the manifest and
rejects of a batch are written once under its batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.plans.photos import one_content_per_image, photo_file_path, property_image_list
from parcelspark.sinks.files import export_attachments
from parcelspark.streaming.common import list_batches, read_stream, run_until_caught_up, write_batch_once


def start_photo_export(spark: SparkSession, images_source: str, inventory: DataFrame, blobs: DataFrame,
                       checkpoint: str, output: str, once: bool = True,
                       max_files_per_trigger: int | None = None):
    """Run the photo export stream; files go to ``<output>/files``."""
    schema = spark.read.parquet(images_source).schema
    stream = read_stream(spark, images_source, schema, max_files_per_trigger)

    def export(batch: DataFrame, batch_id: int) -> None:
        listed = property_image_list(inventory, batch)
        files = (listed.join(one_content_per_image(blobs, listed), "image_id")
                 .select("property_id", "image_id",
                         photo_file_path(F.col("property_id"), F.col("image_id"), F.col("filename")).alias("file_path"),
                         "content"))
        manifest_path = f"{output}/manifest/batch={batch_id}"
        write_batch_once(export_attachments(files, f"{output}/files"), manifest_path)
        rejects = listed.join(blobs.select("image_id"), "image_id", "left_anti").withColumn(
            "reason", F.lit("no_content"))
        write_batch_once(rejects, f"{output}/rejects/batch={batch_id}")

    run_until_caught_up(stream.writeStream.foreachBatch(export)
                        .option("checkpointLocation", f"{checkpoint}/photos"), once)


def exported_photos(spark: SparkSession, output: str) -> DataFrame:
    """Manifest of every photo written so far."""
    batches = list_batches(spark, f"{output}/manifest")
    if not batches:
        return spark.createDataFrame([], "property_id long, image_id long, file_path string, "
                                         "byte_length int, sha256 string")
    return spark.read.parquet(*batches).select("property_id", "image_id", "file_path", "byte_length", "sha256")
