"""Prices the board has approved for the nearest properties like an unpriced one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.functions.geometry import area_centroid, let
from parcelspark.functions.wkt import parse_wkt
from parcelspark.operators.nearest import nearest_items
from parcelspark.session import cpu_partitions, stored
from parcelspark.sources.tables import read_table

COMPARABLES = 5


def comparable_prices(inventory: DataFrame, parcels: DataFrame, approved_prices: DataFrame,
                      count: int = COMPARABLES) -> DataFrame:
    """For each available property without an approved price, the ``count`` nearest
    properties of its class that have one, whatever their status.

    Distances run between parcel centroids, in whole feet.  Properties on the same
    parcel are searched for once.  A property without a class, or whose parcel is
    unknown or has no area, takes no part.
    """
    priced = approved_prices.filter("approved_price IS NOT NULL").select(F.col("property_id").alias("id"), "approved_price")
    located = inventory.filter("propertyClass IS NOT NULL AND parcelNumber IS NOT NULL").select(
        "id", "parcelNumber", F.col("propertyClass").alias("group"), "currentStatus")
    comparables = located.join(priced.select("id"), "id", "left_semi").select(F.col("id").alias("item"), "parcelNumber", "group")
    subjects = located.filter("currentStatus = 'Available'").join(priced, "id", "left_anti").select(
        F.col("id").alias("property_id"), "parcelNumber", "group")

    asked = parcels.select(F.col("parcel_c").alias("parcelNumber"), "geom_wkt").join(
        located.select("parcelNumber"), "parcelNumber", "left_semi").distinct()
    center = let(parse_wkt(F.col("geom_wkt")), lambda parsed: area_centroid(parsed["geom"]))
    centers = stored(asked.repartition(cpu_partitions(parcels.sparkSession)).select("parcelNumber", center.alias("c")), "centers")
    places = centers.filter("c.cx IS NOT NULL").select("parcelNumber", F.col("c.cx").alias("x"), F.col("c.cy").alias("y"))
    points = subjects.select("parcelNumber", "group").distinct().join(places, "parcelNumber").withColumnRenamed("parcelNumber", "query")
    nearest = nearest_items(points, comparables.join(places, "parcelNumber"), count).withColumnsRenamed(
        {"query": "parcelNumber", "item": "comparable_id", "distance": "distance_ft"})
    return (subjects.join(nearest, ["parcelNumber", "group"]).join(priced.withColumnRenamed("id", "comparable_id"), "comparable_id")
            .select("property_id", "rank", "comparable_id", "distance_ft", "approved_price"))


def run_comparable_prices(spark: SparkSession, root: str) -> DataFrame:
    return comparable_prices(*(read_table(spark, root, t) for t in ("inventory", "parcels", "approved_prices")))
