"""Writing binary attachments as files, from the executors holding them.

Each task writes its rows' bytes under a target folder on storage every
executor can reach (a shared file system, HDFS or an object store, via
``pyarrow.fs``).  A file is first written under a temporary name in its
final folder and then renamed, so a retried or repeated task replaces the
same path and never leaves a half-written file under the final name.
"""

from __future__ import annotations

import hashlib
import uuid
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from parcelspark.session import ship_package


def arrow_uri(target: str) -> str:
    """``target`` with the scheme pyarrow knows: Spark's ``s3a`` and ``s3n`` are ``s3`` there."""
    scheme, colon, rest = target.partition("://")
    return f"s3://{rest}" if colon and scheme in ("s3a", "s3n") else target


def _filesystem(target: str):
    """(pyarrow filesystem, path) for a local path, ``file:`` URI or remote URI."""
    from pyarrow import fs
    if target.startswith("file:"):
        root = target[len("file:"):]
        while root.startswith("//"):
            root = root[1:]
        return fs.LocalFileSystem(), root.rstrip("/")
    if "://" in target:
        filesystem, root = fs.FileSystem.from_uri(arrow_uri(target))
        return filesystem, root.rstrip("/")
    return fs.LocalFileSystem(), target.rstrip("/")


@contextmanager
def replacing(filesystem, path: str):
    """An output stream whose content becomes ``path`` when the block ends
    without an error; after an error its temporary file is removed and
    ``path`` is as it was."""
    folder = path.rsplit("/", 1)[0]
    filesystem.create_dir(folder, recursive=True)
    tmp = f"{folder}/.tmp-{uuid.uuid4().hex}"
    out = filesystem.open_output_stream(tmp)
    try:
        yield out
        out.close()
        filesystem.move(tmp, path)
    except BaseException:
        out.close()
        filesystem.delete_file(tmp)
        raise


def write_file(filesystem, path: str, data: bytes) -> None:
    """Write ``data`` to ``path``, replacing it as a whole."""
    with replacing(filesystem, path) as out:
        out.write(data)


def hadoop_path(spark: SparkSession, path: str):
    """(file system, path) as Spark itself resolves ``path``, for listings on the driver."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    filesystem, p = hadoop_path(spark, path)
    return filesystem.exists(p)


def child_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Full URIs of the folders directly below ``path`` whose names start with ``prefix``."""
    filesystem, p = hadoop_path(spark, path)
    if not filesystem.exists(p):
        return []
    return sorted(s.getPath().toString() for s in filesystem.listStatus(p)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


def export_attachments(df: DataFrame, target: str, path_col: str = "file_path",
                       content_col: str = "content") -> DataFrame:
    """Write each row's ``content`` to ``<target>/<path_col>``.

    Returns the rows without content plus byte_length and sha256 of the
    bytes actually written.  Paths must be unique and relative.
    """
    ship_package(df.sparkSession)
    keep = [c for c in df.columns if c != content_col]
    schema = df.select(*keep).schema.add("byte_length", IntegerType()).add("sha256", StringType())

    def write_batches(batches):
        filesystem, root = _filesystem(target)
        for batch in batches:
            paths = batch.column(path_col).to_pylist()
            contents = batch.column(content_col).to_pylist()
            sizes, digests = [], []
            for rel, data in zip(paths, contents):
                if rel is None or data is None or rel.startswith("/") or ".." in rel.split("/"):
                    raise ValueError(f"unsafe or empty attachment path: {rel!r}")
                write_file(filesystem, f"{root}/{rel}", data)
                sizes.append(len(data))
                digests.append(hashlib.sha256(data).hexdigest())
            cols = [batch.column(c) for c in keep] + [pa.array(sizes, pa.int32()), pa.array(digests, pa.string())]
            yield pa.RecordBatch.from_arrays(cols, names=keep + ["byte_length", "sha256"])

    return df.mapInArrow(write_batches, schema)


def read_attachments(spark, target: str) -> DataFrame:
    """Read written files back (path relative to ``target``, bytes, length)."""
    base = target.rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*").load(base))
    rel = F.regexp_replace(F.col("path"), r"^.*?" + base.replace(".", r"\.") + "/", "")
    return files.select(rel.alias("file_path"), "content", F.col("length").cast("int").alias("byte_length"))
