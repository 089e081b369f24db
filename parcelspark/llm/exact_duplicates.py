"""Exact duplicates by two passes over a Bloom filter of repeated hashes.

The first pass counts how often each slot of a Bloom filter is hit and keeps
the slots hit twice or more.  A text whose slots are not all among them occurs
once for certain, so in the second pass such rows go straight to the result
and only the others are shuffled and compared by their SHA-256.

Texts are equal when they are identical after every run of blanks, tabs and
line ends is replaced by one space.  A missing text counts as empty.  Among
equal texts the row with the smallest id stays (a missing id comes last; of
fully repeated rows one stays).
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelspark.llm.common import prepare_workers, read_documents, whole_row
from parcelspark.operators.skew import join_group_totals
from parcelspark.session import new_work_path, stored

#: A filter has 16 slots a row, within these bounds (32 MB at most).  More rows than
#: one filter serves are split into ranges of their hashes, each with its own filter.
MIN_SLOTS, MAX_SLOTS, SLOTS_PER_ROW = 2 ** 16, 2 ** 28, 16
HASHES = 3
_BITMAP_BITS = 32_768

EXACT_COPIES_SQL = r"""
WITH d AS (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
           FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM d WINDOW same AS (PARTITION BY text_sha256)
"""


def normalized_text(text: str = "text") -> Column:
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def _slots(key: Column, slots: int) -> list[Column]:
    first, step = F.pmod(key, F.lit(slots)), F.shiftrightunsigned(key, 32) % slots
    return [(first + step * i) % slots for i in range(HASHES)]


def hash_ranges(spark: SparkSession, rows: DataFrame) -> list[DataFrame]:
    """Stored ``rows`` in parts of similar keys that one filter serves each.

    Usually that is one part.  Otherwise each task files its rows by range, which
    moves none of them, and every part reads only its own.
    """
    parts = -(-rows.count() * SLOTS_PER_ROW // MAX_SLOTS)
    if parts <= 1:
        return [rows]
    path = new_work_path(spark, "hash-ranges")
    rows.withColumn("hash_range", F.pmod(F.shiftright("key", 32), F.lit(parts)).cast("int")).write.partitionBy("hash_range").parquet(path)
    filed = spark.read.schema(T.StructType([*rows.schema, T.StructField("hash_range", T.IntegerType())])).parquet(path)
    return [filed.filter(F.col("hash_range") == part).drop("hash_range") for part in range(parts)]


def repeated_slots(keys: DataFrame, key: str) -> np.ndarray:
    """First pass: the filter's bits, set where two or more rows hit a slot."""
    slots = MIN_SLOTS
    rows = keys.count()
    while slots < min(MAX_SLOTS, rows * SLOTS_PER_ROW):
        slots *= 2
    hit = (keys.select(F.explode(F.array(*_slots(F.col(key), slots))).alias("slot"))
           .groupBy("slot").count().filter("count > 1"))
    bitmaps = (hit.groupBy((F.col("slot") / _BITMAP_BITS).cast("int").alias("part"))
               .agg(F.bitmap_construct_agg(F.col("slot") % _BITMAP_BITS).alias("bits")))
    filter_bits = np.zeros(slots // 8, np.uint8)
    for part, bits in bitmaps.toLocalIterator():  # MAX_SLOTS / 8 bytes at most
        start = part * (_BITMAP_BITS // 8)
        filter_bits[start:start + len(bits)] = np.frombuffer(bits, np.uint8)
    return filter_bits


def possibly_repeated(spark: SparkSession, filter_bits: np.ndarray, key: Column) -> Column:
    """Second pass: whether all slots of a key were hit by two or more rows."""
    shared = spark.sparkContext.broadcast(filter_bits)
    slots = len(filter_bits) * 8

    @F.pandas_udf("boolean")
    def test(*found: pd.Series) -> pd.Series:
        bits, all_set = shared.value, True
        for slot in found:
            at = slot.to_numpy()
            all_set = all_set & ((bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1).astype(bool)
        return pd.Series(all_set)

    return test(*_slots(key, slots))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id that stays, the group's size, the digest.

    Other columns of ``docs`` are ignored.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    digests = stored(
        docs.select(F.col(id_col).alias("doc_id"), normalized_text(text_col).alias("_text"))
        .select("doc_id", F.unhex(F.sha2("_text", 256)).alias("sha"), F.xxhash64("_text").alias("key")),
        "text-digests")
    tested = reduce(DataFrame.unionByName, (part.withColumn("repeated", possibly_repeated(spark, repeated_slots(part, "key"), F.col("key")))
                                            for part in hash_ranges(spark, digests)))
    single = tested.filter(~F.col("repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "sha",
        F.lit(True).alias("kept"))
    groups = join_group_totals(stored(tested.filter("repeated").select("doc_id", "sha"), "repeated-texts"),
                               "sha", {"keep_id": F.min("doc_id"), "group_size": F.count(F.lit(1))})
    groups = groups.select("doc_id", "keep_id", "group_size", "sha",
                           (F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"))
    return single.unionByName(groups).select(
        F.col("doc_id").alias(id_col), "keep_id", "group_size", "kept",
        F.lower(F.hex("sha")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one row of each group of equal texts, with all its columns.

    Rows that the filter rules out as repeated are never shuffled; the rest
    are reduced within each task before they move.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    rows = docs.select(whole_row(docs).alias("row"), F.xxhash64(normalized_text(text_col)).alias("key"))
    keys = stored(rows.select("key"), "text-keys")
    if keys.count() * SLOTS_PER_ROW <= MAX_SLOTS:
        parts = [(rows, keys)]
    else:
        parts = [(part, part) for part in hash_ranges(spark, rows)]
    order = F.struct(F.col(f"row.{id_col}").isNull(), F.col(f"row.{id_col}"))
    kept = []
    for part, own_keys in parts:
        tested = part.withColumn("repeated", possibly_repeated(spark, repeated_slots(own_keys, "key"), F.col("key")))
        kept.append(tested.filter(~F.col("repeated")).select("row.*"))
        kept.append(tested.filter("repeated").groupBy(F.sha2(normalized_text(f"row.{text_col}"), 256).alias("sha"))
                    .agg(F.min_by("row", order).alias("row")).select("row.*"))
    return reduce(DataFrame.unionByName, kept)


def run_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents by equal text and tell which row of each group stays."""
    return exact_copies(read_documents(spark, root))
