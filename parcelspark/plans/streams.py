"""Streaming jobs run over a whole table: each starts its stream on the
table, processes everything available and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelspark.session import new_work_path
from parcelspark.sources.tables import read_table, table_path
from parcelspark.streaming.failure_rate import current_failure_rates, start_failure_rate
from parcelspark.streaming.inventory_snapshot import current_snapshot, start_inventory_snapshot
from parcelspark.streaming.inventory_upsert import current_inventory, start_inventory_upsert
from parcelspark.streaming.photo_export import exported_photos, start_photo_export


def run_inventory_snapshot_stream(spark: SparkSession, root: str) -> DataFrame:
    base = new_work_path(spark, "inventory-snapshot")
    start_inventory_snapshot(spark, table_path(root, "api_responses"), f"{base}/checkpoint", f"{base}/out")
    return current_snapshot(spark, f"{base}/out")


def run_photo_export_stream(spark: SparkSession, root: str) -> DataFrame:
    base = new_work_path(spark, "photo-export")
    start_photo_export(spark, table_path(root, "property_images"), read_table(spark, root, "inventory"),
                       read_table(spark, root, "image_blobs"), f"{base}/checkpoint", f"{base}/out")
    return exported_photos(spark, f"{base}/out")


def run_response_failure_rate_hourly(spark: SparkSession, root: str) -> DataFrame:
    base = new_work_path(spark, "service-health")
    start_failure_rate(spark, table_path(root, "api_responses"), f"{base}/checkpoint", f"{base}/out")
    return current_failure_rates(spark, f"{base}/out")


def run_inventory_parcel_upsert_stream(spark: SparkSession, root: str) -> DataFrame:
    base = new_work_path(spark, "inventory-upsert")
    start_inventory_upsert(spark, table_path(root, "inventory"), f"{base}/checkpoint", f"{base}/out")
    return current_inventory(spark, f"{base}/out")
