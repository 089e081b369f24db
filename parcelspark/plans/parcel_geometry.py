"""Parcel geometry jobs: parsing reports, bounding boxes, lot dimensions,
areas, centroids and longitude-latitude outlines.

Each row of ``parcels`` (repeats included) yields one output row; the
geometry maths runs as built-in expressions on executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.functions.geometry import envelope, narrowest_sides, with_area_and_centroid
from parcelspark.functions.projection import reproject, transform_point
from parcelspark.functions.wkt import to_wkt, with_parsed_geometry
from parcelspark.session import cut_lineage, new_work_path, spread_for_cpu
from parcelspark.sources.tables import read_table

STATE_PLANE_SRID = 2965
WGS84_SRID = 4326


def parsed_parcels(parcels: DataFrame) -> DataFrame:
    """Parcels with status, geometry_type and geom columns."""
    return with_parsed_geometry(spread_for_cpu(parcels), "geom_wkt")


def geometry_counts(df: DataFrame) -> DataFrame:
    """Add polygons, rings and vertices counts for readable geometries."""
    g = F.col("geom")
    return (df.withColumn("polygons", F.size(g).cast("int"))
            .withColumn("rings", F.size(F.flatten(g)).cast("int"))
            .withColumn("vertices", F.size(F.flatten(F.flatten(g))).cast("int")))


def parse_parcel_geometry(parcels: DataFrame) -> DataFrame:
    """Describe each parcel outline: status, type and part/ring/vertex counts."""
    df = geometry_counts(parsed_parcels(parcels))
    ok = F.col("status") == "ok"
    return df.select("parcel_c", "geom_wkt", "status", "geometry_type",
                     *[F.when(ok, F.col(c)).alias(c) for c in ("polygons", "rings", "vertices")])


def write_quarantine(report: DataFrame, path: str) -> str:
    """Write the rows whose status is not 'ok' to ``path`` (Parquet)."""
    report.filter(F.col("status") != "ok").write.parquet(path)
    return path


def run_parse_parcel_geometry(spark: SparkSession, root: str) -> DataFrame:
    report = cut_lineage(parse_parcel_geometry(read_table(spark, root, "parcels")))
    write_quarantine(report, new_work_path(spark, "parcel-geometry-quarantine"))
    return report


def parcel_envelopes(parcels: DataFrame) -> DataFrame:
    """Bounding box of each parcel in state-plane feet."""
    env = envelope(F.col("geom"))
    return parsed_parcels(parcels).select(
        "parcel_c", "geom_wkt", env["xmin"].alias("xmin"), env["xmax"].alias("xmax"),
        env["ymin"].alias("ymin"), env["ymax"].alias("ymax"))


def run_parcel_envelopes(spark: SparkSession, root: str) -> DataFrame:
    return parcel_envelopes(read_table(spark, root, "parcels"))


def whole_feet_text(value):
    """Round to whole feet, halves to even, as integer text.

    The difference of two coordinates written with a few decimals is first
    rounded to 6 decimals, so a written half (40.50) is not lost to binary
    rounding before the half-even rule applies.
    """
    exact = F.round(value, 6).cast("decimal(24,6)")
    return F.bround(exact, 0).cast("long").cast("string")


def lot_dimensions(parcels: DataFrame) -> DataFrame:
    """Width (shorter side) and length (longer side) of each parcel's
    axis-aligned bounding box, in whole feet."""
    env = parcel_envelopes(parcels)
    dx = F.col("xmax") - F.col("xmin")
    dy = F.col("ymax") - F.col("ymin")
    return env.select("parcel_c", "geom_wkt", whole_feet_text(F.least(dx, dy)).alias("width"),
                      whole_feet_text(F.greatest(dx, dy)).alias("length"))


def run_lot_dimensions(spark: SparkSession, root: str) -> DataFrame:
    return lot_dimensions(read_table(spark, root, "parcels"))


def true_lot_sides(parcels: DataFrame) -> DataFrame:
    """Each lot's own width and length in feet, whichever way it is turned: the sides
    of the narrowest strip that holds its outline."""
    sides = narrowest_sides("geom")
    df = parsed_parcels(parcels).withColumn("sides", F.when(F.col("geom").isNotNull(), sides))
    return df.select("parcel_c", "geom_wkt", F.col("sides.width").alias("width_ft"),
                     F.greatest("sides.width", "sides.length").alias("length_ft"))


def run_true_lot_sides(spark: SparkSession, root: str) -> DataFrame:
    return true_lot_sides(read_table(spark, root, "parcels"))


def parcels_with_centroids(parcels: DataFrame) -> DataFrame:
    """Parsed parcels plus area, centroid_x and centroid_y (state plane)."""
    return with_area_and_centroid(parsed_parcels(parcels), "geom", "area", "centroid_x", "centroid_y")


def parcel_centroids(parcels: DataFrame) -> DataFrame:
    """Area-weighted centroid in state-plane feet and as latitude/longitude."""
    df = parcels_with_centroids(parcels)
    ll = transform_point(F.col("centroid_x"), F.col("centroid_y"), STATE_PLANE_SRID, WGS84_SRID)
    return df.select("parcel_c", "geom_wkt", "centroid_x", "centroid_y",
                     ll["y"].alias("latitude"), ll["x"].alias("longitude"))


def run_parcel_centroids(spark: SparkSession, root: str) -> DataFrame:
    return parcel_centroids(read_table(spark, root, "parcels"))


def parcel_boundary_wkt(parcels: DataFrame) -> DataFrame:
    """Each outline transformed vertex by vertex to longitude-latitude WKT."""
    df = parsed_parcels(parcels)
    out = to_wkt(reproject(F.col("geom"), STATE_PLANE_SRID, WGS84_SRID), F.col("geometry_type"))
    return df.select("parcel_c", "geom_wkt", out.alias("boundary_wkt"))


def run_parcel_boundary_wkt(spark: SparkSession, root: str) -> DataFrame:
    return parcel_boundary_wkt(read_table(spark, root, "parcels"))


def parcel_area_check(parcels: DataFrame) -> DataFrame:
    """Recorded square footage against the outline's planar area."""
    df = parcels_with_centroids(parcels)
    area = F.when(F.col("status") == "ok", F.col("area"))
    ratio = F.when(area.isNotNull() & (area != 0), F.col("estsqft") / area)
    return df.select("parcel_c", "geom_wkt", "estsqft", area.alias("area_sqft"), ratio.alias("ratio"))


def run_parcel_area_check(spark: SparkSession, root: str) -> DataFrame:
    return parcel_area_check(read_table(spark, root, "parcels"))
