"""Property photo jobs: image lists, stored bytes, integrity reports and the
photo export of a load batch's parcels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.functions.text import safe_file_name
from parcelspark.session import export_dir, stored
from parcelspark.sinks.files import export_attachments
from parcelspark.sources.tables import read_table

PROPERTY_OWNER = "PROPERTY"


def property_image_list(inventory: DataFrame, images: DataFrame) -> DataFrame:
    """Photos of every inventory property (owner type exactly 'PROPERTY')."""
    imgs = images.filter(F.col("ownerType") == PROPERTY_OWNER).select(
        F.col("ownerId").alias("property_id"), F.col("id").alias("image_id"), "filename")
    props = inventory.select(F.col("id").alias("property_id"), "parcelNumber")
    return imgs.join(props, "property_id").select("property_id", "parcelNumber", "image_id", "filename")


def run_property_image_list(spark: SparkSession, root: str) -> DataFrame:
    return property_image_list(read_table(spark, root, "inventory"), read_table(spark, root, "property_images"))


PROPERTY_IMAGE_LIST_SQL = """
SELECT i.ownerId AS property_id, p.parcelNumber, i.id AS image_id, i.filename
FROM property_images i JOIN inventory p ON p.id = i.ownerId WHERE i.ownerType = 'PROPERTY'
"""


def distinct_blobs(blobs: DataFrame, listed: DataFrame) -> DataFrame:
    """One row per distinct (image_id, content) of the listed images.

    Contents are told apart by their digests, so the bytes are never a
    grouping key, and those of other images stay in the scan.
    """
    wanted = blobs.select("image_id", "content").join(listed.select("image_id"), "image_id", "left_semi")
    return wanted.withColumn("sha256", F.sha2("content", 256)).dropDuplicates(["image_id", "sha256"])


def image_content(inventory: DataFrame, images: DataFrame, blobs: DataFrame) -> DataFrame:
    """Listed photos with their stored bytes; photos without bytes are marked missing."""
    listed = property_image_list(inventory, images)
    b = distinct_blobs(blobs, listed)
    j = listed.join(b, "image_id", "left")
    c = F.col("content")
    return j.select("image_id", "property_id", c, c.isNull().alias("missing"),
                    F.length(c).cast("int").alias("byte_length"), "sha256")


def run_image_content(spark: SparkSession, root: str) -> DataFrame:
    return image_content(*(read_table(spark, root, t) for t in ("inventory", "property_images", "image_blobs")))


IMAGE_CONTENT_SQL = """
WITH listed AS (
  SELECT i.ownerId AS property_id, i.id AS image_id FROM property_images i
  JOIN inventory p ON p.id = i.ownerId WHERE i.ownerType = 'PROPERTY'),
b AS (SELECT DISTINCT image_id, content FROM image_blobs)
SELECT l.image_id, l.property_id, b.content, b.content IS NULL AS missing,
       CAST(octet_length(b.content) AS INTEGER) AS byte_length, lower(sha256(b.content)) AS sha256
FROM listed l LEFT JOIN b ON b.image_id = l.image_id
"""


def image_integrity(inventory: DataFrame, images: DataFrame, blobs: DataFrame) -> DataFrame:
    """Property photos that cannot be exported, with the reason."""
    imgs = images.filter(F.col("ownerType") == PROPERTY_OWNER).select(
        F.col("id").alias("image_id"), F.col("ownerId").alias("owner_id"))
    known = inventory.select(F.col("id").alias("owner_id")).withColumn("_known", F.lit(True))
    stored = blobs.groupBy("image_id").agg(F.max(F.length("content")).alias("_longest"))
    j = imgs.join(known, "owner_id", "left").join(stored, "image_id", "left")
    reason = (F.when(F.col("_known").isNull(), "unknown_owner")
              .when(F.col("_longest").isNull(), "no_content")
              .when(F.col("_longest") == 0, "empty_content"))
    return j.select("image_id", "owner_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def run_image_integrity(spark: SparkSession, root: str) -> DataFrame:
    return image_integrity(*(read_table(spark, root, t) for t in ("inventory", "property_images", "image_blobs")))


IMAGE_INTEGRITY_SQL = """
SELECT image_id, owner_id, reason FROM (
  SELECT i.id AS image_id, i.ownerId AS owner_id,
    CASE WHEN NOT EXISTS (SELECT 1 FROM inventory p WHERE p.id = i.ownerId) THEN 'unknown_owner'
         WHEN NOT EXISTS (SELECT 1 FROM image_blobs b WHERE b.image_id = i.id) THEN 'no_content'
         WHEN (SELECT max(octet_length(b.content)) FROM image_blobs b WHERE b.image_id = i.id) = 0 THEN 'empty_content'
    END AS reason
  FROM property_images i WHERE i.ownerType = 'PROPERTY') WHERE reason IS NOT NULL
"""


def image_filename_collisions(inventory: DataFrame, images: DataFrame) -> DataFrame:
    """(property, filename) pairs carried by two or more photos."""
    listed = property_image_list(inventory, images).filter(F.col("filename").isNotNull())
    return (listed.groupBy("property_id", "filename").agg(F.count(F.lit(1)).alias("images"))
            .filter(F.col("images") >= 2))


def run_image_filename_collisions(spark: SparkSession, root: str) -> DataFrame:
    return image_filename_collisions(read_table(spark, root, "inventory"), read_table(spark, root, "property_images"))


IMAGE_FILENAME_COLLISIONS_SQL = """
SELECT i.ownerId AS property_id, i.filename, count(*) AS images
FROM property_images i JOIN inventory p ON p.id = i.ownerId
WHERE i.ownerType = 'PROPERTY' AND i.filename IS NOT NULL
GROUP BY i.ownerId, i.filename HAVING count(*) >= 2
"""


def photo_file_path(property_id, image_id, filename):
    """'<property id>/<image id>_<safe name>': unique per image, never
    leaving the target folder."""
    return F.concat(property_id.cast("string"), F.lit("/"), image_id.cast("string"), F.lit("_"),
                    safe_file_name(filename))


def one_content_per_image(blobs: DataFrame, listed: DataFrame) -> DataFrame:
    """One stored content per listed image (the one with the smallest digest when
    an image has differing contents), chosen by a partial aggregate."""
    return blobs.join(listed.select("image_id"), "image_id", "left_semi").groupBy("image_id").agg(
        F.min_by("content", F.sha2("content", 256)).alias("content"))


def parcel_photo_files(batch: DataFrame, inventory: DataFrame, images: DataFrame, blobs: DataFrame) -> DataFrame:
    """Photos to save for the batch's parcels: parcel, property, image, path, bytes."""
    wanted = batch.select(F.col("parcel").alias("parcelNumber")).filter(F.col("parcelNumber").isNotNull()).distinct()
    props = inventory.join(wanted, "parcelNumber", "left_semi")
    listed = property_image_list(props, images)
    return (listed.join(one_content_per_image(blobs, listed), "image_id")
            .select(F.col("parcelNumber").alias("parcel_number"), "property_id", "image_id",
                    photo_file_path(F.col("property_id"), F.col("image_id"), F.col("filename")).alias("file_path"),
                    "content"))


def photo_rejects(batch: DataFrame, inventory: DataFrame, images: DataFrame, blobs: DataFrame) -> DataFrame:
    """Listed photos of the batch's parcels without stored bytes."""
    wanted = batch.select(F.col("parcel").alias("parcelNumber")).filter(F.col("parcelNumber").isNotNull()).distinct()
    listed = property_image_list(inventory.join(wanted, "parcelNumber", "left_semi"), images)
    return listed.join(blobs.select("image_id"), "image_id", "left_anti").withColumn("reason", F.lit("no_content"))


def parcel_photos(spark: SparkSession, batch: DataFrame, inventory: DataFrame, images: DataFrame,
                  blobs: DataFrame, target: str, rejects_path: str) -> DataFrame:
    """Write the batch's photos under ``target`` and return the manifest.

    ``target`` holds photos only, so a rerun replaces the same paths and adds
    no other.  Photos without stored bytes are added to ``rejects_path``.
    """
    manifest = stored(export_attachments(parcel_photo_files(batch, inventory, images, blobs), target), "photo-manifest")
    rejects = photo_rejects(batch, inventory, images, blobs).withColumn("recorded_at", F.current_timestamp())
    rejects.write.mode("append").parquet(rejects_path)
    return manifest


def run_parcel_photos(spark: SparkSession, root: str) -> DataFrame:
    tables = [read_table(spark, root, t) for t in ("property_load", "inventory", "property_images", "image_blobs")]
    return parcel_photos(spark, *tables, target=f"{export_dir(spark)}/parcel-photos",
                         rejects_path=f"{export_dir(spark)}/parcel-photos-rejects")
