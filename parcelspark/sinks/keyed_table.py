"""A standing Parquet table kept current by merging batches of rows into it by key.

The table is partitioned by a hash of the key.  A merge reads the partitions that
its keys fall in, stores the merged rows, and lets Spark replace just these
partitions (dynamic partition overwrite) once all of them are written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from parcelspark.session import stored
from parcelspark.sinks.files import path_exists

BUCKETS = 64


def replace_by_key(key: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A merge in which incoming rows replace all standing rows of their key.

    Rows without a key replace nothing: standing ones stay, and incoming ones
    are added unless an equal row is there.
    """
    def merge(standing: DataFrame, incoming: DataFrame) -> DataFrame:
        columns = standing.columns
        kept = standing.join(incoming.select(key).distinct(), key, "left_anti").select(columns)
        unkeyed = F.col(key).isNull()
        added = incoming.filter(unkeyed).select(columns).subtract(standing.filter(unkeyed))
        return kept.unionByName(incoming.filter(~unkeyed)).unionByName(added)
    return merge


def _partitioned(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table's current rows with their ``bucket``; none if nothing was merged yet."""
    full = StructType([*spark.createDataFrame([], schema).schema, StructField("bucket", IntegerType())])
    return spark.read.schema(full).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], full)


def read_keyed_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table's current rows."""
    return _partitioned(spark, path, schema).drop("bucket")


def merge_into_table(incoming: DataFrame, path: str, key: str,
                     merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Merge ``incoming`` into the table at ``path``; ``merge`` combines the
    standing and the incoming rows of the partitions concerned."""
    spark, schema = incoming.sparkSession, incoming.schema
    bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")
    incoming = stored(incoming, "merge")
    touched = [r[0] for r in incoming.select(bucket).distinct().collect()]
    standing = _partitioned(spark, path, schema).filter(F.col("bucket").isin(touched)).drop("bucket")
    # Stored first: a partition cannot be replaced while it is read.
    merged = stored(merge(standing, incoming).withColumn("bucket", bucket).hint("rebalance", "bucket"), "merge")
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path))
