"""Relational tables and query results read over JDBC, in parallel.

A table is split into ``num_partitions`` ranges of a numeric column, each
read by its own task, so a large table is never pulled through one
connection.  The JDBC driver for the database must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_database(spark: SparkSession, url: str, table_or_query: str, partition_column: str | None = None,
                  lower_bound: int | None = None, upper_bound: int | None = None,
                  num_partitions: int | None = None, fetch_size: int = 10000, **options) -> DataFrame:
    """Read a table (name) or a query (text starting with SELECT) over JDBC.

    With ``partition_column`` and its bounds the read is split into
    ``num_partitions`` parallel range reads.  Extra ``options`` (user,
    password, driver, ...) are passed to the JDBC source unchanged.
    """
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    text = table_or_query.strip()
    if text.lower().startswith("select"):
        reader = reader.option("dbtable", f"({text}) AS q")
    else:
        reader = reader.option("dbtable", text)
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()
