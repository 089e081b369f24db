"""Image bytes stored as files, one file per image, read unchanged.

Files are named ``<image id>`` (any extension) anywhere below the folder.
Spark's binary file source skips files it considers hidden (names starting
with '_' or '.') and empty files, so files are stored under their numeric
image id, and listed images whose file is absent or empty are reported by
:func:`missing_attachments`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_attachments(spark: SparkSession, path: str) -> DataFrame:
    """(image_id, content, byte_length, path) for every stored image file."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path))
    image_id = F.regexp_extract(F.col("path"), r"/(\d+)(\.[^/]*)?$", 1)
    return files.select(F.when(image_id != "", image_id.cast("long")).alias("image_id"), "content",
                        F.col("length").cast("int").alias("byte_length"), "path")


def missing_attachments(images: DataFrame, stored: DataFrame) -> DataFrame:
    """Listed images (column ``image_id``) with no stored file."""
    return images.join(stored.select("image_id"), "image_id", "left_anti")
