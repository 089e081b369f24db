"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "parcelspark",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for the library's jobs.

    On a cluster pass ``master=None`` and let spark-submit decide; the
    settings below are the ones the jobs rely on (UTC session time, AQE with
    skew-join splitting, no web UI).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream progress and written tables.

    It is the session's ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh temporary folder (and the setting is
    filled in); a cluster session without it is an error, because a
    machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="parcelspark-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return sc.getCheckpointDir().rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the work folder for one run's output."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def export_dir(spark: SparkSession) -> str:
    """The folder for files made for people: the session's setting
    ``spark.parcelspark.export.dir``, else a fixed place in the work folder."""
    return spark.conf.get("spark.parcelspark.export.dir", None) or f"{work_dir(spark)}/exports"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder (reliable checkpoint)."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage like a checkpoint, survives lost executors, and tells
    Spark the true size of the table for its join choices.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Give CPU-heavy geometry work at least one partition per core.

    Only plain scans are inspected: large inputs already arrive in many file
    splits and are left alone, and a small file that would be read by one
    task is spread round-robin.  Frames that already went through a shuffle
    (aggregates, joins) keep their partitioning.
    """
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    if any(op in plan for op in ("Aggregate", "Join", "Repartition", "Window", "Sort")):
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def cpu_partitions(spark: SparkSession) -> int:
    """Partition count for CPU-heavy rows: at least one per core and at
    least the configured shuffle partitions."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, spark.sparkContext.defaultParallelism)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per context).

    Jobs that run Python on executors (file and workbook writers) reference
    functions of this package.  When the package is not installed on the
    executors, a zip of it is added to the context with ``addPyFile``.
    """
    import importlib.util
    import zipfile

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    spec = importlib.util.find_spec("parcelspark")
    if spec is not None and spec.origin and "site-packages" in spec.origin:
        _SHIPPED.add(key)
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="parcelspark-pkg-"), "parcelspark.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
