"""Looking back along a sorted table without gathering it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.session import cut_lineage


def carry_forward(df: DataFrame, keys: Sequence[str], value: Column, name: str, before: bool = False) -> DataFrame:
    """Add the newest non-NULL ``value`` up to each row, in ascending order of ``keys``.

    With ``before`` the row's own value does not count.  ``keys`` must order the
    rows uniquely.  The rows are range-partitioned once and stored; each partition
    looks back within itself.  Only the last value of each partition, one row for
    each, passes through the driver, to be carried into the partitions after it.
    """
    spark = df.sparkSession
    rows = cut_lineage(df.withColumn("_value", value).orderBy(*keys).withColumn("_part", F.spark_partition_id()))
    newest_in = F.max_by("_value", F.when(F.col("_value").isNotNull(), F.struct(*keys)))
    carried, newest = [], None
    for part, value in sorted(rows.groupBy("_part").agg(newest_in).collect(), key=lambda r: r[0]):
        carried.append((part, newest))
        newest = newest if value is None else value
    earlier = F.broadcast(spark.createDataFrame(
        carried, f"_part int, _earlier {rows.schema['_value'].dataType.simpleString()}"))
    so_far = Window.partitionBy("_part").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    return (rows.withColumn("_own", F.last("_value", ignorenulls=True).over(so_far)).join(earlier, "_part")
            .withColumn(name, F.coalesce("_own", "_earlier")).drop("_part", "_value", "_own", "_earlier"))


def running_totals(df: DataFrame, group: str, order: Sequence[str], values: dict[str, Column]) -> DataFrame:
    """Add, for each name in ``values``, the sum of its whole-number values over the
    earlier rows of the same ``group``, 0 for a group's first row.

    ``order`` must order each group's rows uniquely.  The rows are range-partitioned
    by group and order and stored, so a large group spreads over several tasks.  A
    partition can only continue the last group of those before it; that group's
    totals, one row for each partition, pass through the driver.
    """
    spark = df.sparkSession
    own = {f"_{name}": F.coalesce(value.cast("long"), F.lit(0)) for name, value in values.items()}
    rows = cut_lineage(df.withColumns(own).orderBy(group, *order).withColumn("_part", F.spark_partition_id()))
    sums = rows.groupBy("_part", group).agg(*[F.sum(c).alias(c) for c in own])
    last = F.max(F.struct(group, *own))
    carried, current, totals = [], None, [0] * len(own)
    for part, (ends_with, *added) in sorted(sums.groupBy("_part").agg(last).collect(), key=lambda r: r[0]):
        carried.append((part, current, *totals))
        totals = [a + b for a, b in zip(totals, added)] if ends_with == current else added
        current = ends_with
    before = F.broadcast(spark.createDataFrame(
        carried, f"_part int, _current {rows.schema[group].dataType.simpleString()}, " + ", ".join(f"_before{c} long" for c in own)))
    earlier = Window.partitionBy("_part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    continued = F.col(group).eqNullSafe(F.col("_current"))
    within = rows.withColumns({f"_own{c}": F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in own}).join(before, "_part")
    return within.select(*df.columns, *[
        (F.col(f"_own_{name}") + F.when(continued, F.col(f"_before_{name}")).otherwise(0)).alias(name) for name in values])
