"""The parcel load batch: a CSV file bound by position under a text schema.

Every field is read as text exactly as the file holds it: an unquoted empty
field is NULL, a quoted empty field ``""`` is empty text, doubled quotes and
embedded newlines stay inside their field.  A malformed record fails the
whole batch rather than loading part of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from parcelspark.session import new_work_path

# Columns of the property load batch, in file order.
BATCH_COLUMNS = ("parcel", "property_status", "property_class", "inventory_type", "tag")
BATCH_SCHEMA = StructType([StructField(c, StringType(), True) for c in BATCH_COLUMNS])

# A NULL marker no real field holds, so that quoted empty text stays empty.
_NULL_SENTINEL = "\u0000<null>\u0000"


def load_csv_batch(spark: SparkSession, path: str, schema: StructType = BATCH_SCHEMA) -> DataFrame:
    """Read a CSV batch with a header, binding fields by position.

    ``multiLine`` keeps embedded newlines inside quoted fields; a multi-line
    CSV file is read by one task, so a large batch should arrive as many
    files.  Column pruning is turned off for this scan so a short record is
    always detected.
    """
    spark.conf.set("spark.sql.csv.parser.columnPruning.enabled", "false")
    df = (spark.read.schema(schema)
          .option("header", True)
          .option("mode", "FAILFAST")
          .option("multiLine", True)
          .option("quote", '"')
          .option("escape", '"')
          .option("nullValue", _NULL_SENTINEL)
          .option("emptyValue", "")
          .option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False)
          .option("enforceSchema", True)
          .csv(path))
    return df


def bind_by_position(df: DataFrame, columns=BATCH_COLUMNS) -> DataFrame:
    """Bind an already-typed batch to the text schema by column position."""
    if len(df.columns) != len(columns):
        raise ValueError(f"batch has {len(df.columns)} columns, expected {len(columns)}")
    return df.select(*[F.col(f"`{src}`").cast("string").alias(dst) for src, dst in zip(df.columns, columns)])


def replace_staging(df: DataFrame, name: str) -> DataFrame:
    """Make ``df`` the current staging table ``name``.

    The batch is written once to a fresh folder in the shared work folder
    and the temporary view ``name`` is re-pointed at it, replacing the
    previous batch as a whole; readers never see a half-loaded batch.
    """
    spark = df.sparkSession
    path = new_work_path(spark, f"staging-{name}")
    df.write.parquet(path)
    staged = spark.read.parquet(path)
    staged.createOrReplaceTempView(name)
    return staged


def write_csv_batch(df: DataFrame, path: str) -> None:
    """Write a batch as CSV with a header, quoting so that it reads back unchanged."""
    (df.write.option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", '""')
     .mode("errorifexists").csv(path))
