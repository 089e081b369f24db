"""Reading the land bank's tables.

Every table is one Parquet dataset ``<root>/<name>.parquet``.  Reads are
plain ``spark.read.parquet`` so Catalyst can push filters and prune columns
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root``."""
    return spark.read.parquet(table_path(root, name))
