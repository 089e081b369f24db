"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from parcelspark.sinks.files import child_folders, hadoop_path, path_exists


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or a single Parquet file) read as a stream of its files.

    The file source watches folders; a single-file table is watched through
    its parent folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    filesystem, source = hadoop_path(spark, path)
    if filesystem.getFileStatus(source).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def run_until_caught_up(writer: DataStreamWriter, once: bool = True):
    """Start the query; with ``once`` process what is available and stop."""
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _complete_attempts(spark: SparkSession, path: str) -> list[str]:
    """Attempt folders below a batch folder that finished writing."""
    return [a for a in child_folders(spark, path, "attempt=") if path_exists(spark, f"{a}/_SUCCESS")]


def write_batch_once(df: DataFrame, path: str) -> None:
    """Write one micro-batch's output unless a replay already wrote it.

    Each attempt writes its own ``attempt=<id>`` folder, so an attempt that
    died half-way is never overwritten or removed; readers take the first
    complete attempt.
    """
    if not _complete_attempts(df.sparkSession, path):
        df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/attempt={uuid.uuid4().hex}")


def list_batches(spark: SparkSession, path: str) -> list[str]:
    """The complete output of every finished batch below ``path``, in batch order."""
    batches = sorted(child_folders(spark, path, "batch="), key=lambda p: int(p.rsplit("=", 1)[1]))
    return [done[0] for b in batches if (done := _complete_attempts(spark, b))]
