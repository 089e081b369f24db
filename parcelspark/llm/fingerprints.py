"""Order MinHash fingerprints: signatures that follow edit distance.

Every run of ``K`` characters is numbered by its occurrence, so that repeats
count.  For each of ``SKETCHES`` hash functions the ``2`` smallest of these
numbered k-mers are put in the order in which they stand in the text, and the
pair is hashed.  Two texts share such an entry only if they have the same
k-mers in the same order; the share of equal entries is their likeness.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.llm.common import prepare_workers, read_documents, text_key
from parcelspark.llm.text_hashes import mix
from parcelspark.session import cpu_partitions

K, SKETCHES = 8, 64
#: K-mers hashed at once, so that the work fits into one small reused buffer.
_BLOCK = 2 ** 13
_buffer = np.empty(SKETCHES * _BLOCK, np.uint32)
_ODD = (mix(np.arange(1, SKETCHES + K + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_MULTIPLIERS, _LETTERS = _ODD[:SKETCHES, None], _ODD[SKETCHES:]
_LOW, _HALF = np.uint64(2 ** 32 - 1), np.uint64(32)


def _mix32(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 32-bit numbers, in place."""
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        x ^= x >> np.uint32(shift)
        x *= np.uint32(factor)
    x ^= x >> np.uint32(16)
    return x


def numbered_kmers(text: str) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of (k-mer, occurrence number), and where each stands.

    A text shorter than ``K`` is one k-mer, filled up with zeros.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass").ljust(4 * K, b"\0"), "<u4")
    n = len(codes) - K + 1
    kmers = codes[:n] * _LETTERS[0]
    for i in range(1, K):
        kmers += codes[i:i + n] * _LETTERS[i]
    order = _mix32(kmers).astype(np.uint64)
    order <<= _HALF
    order |= np.arange(n, dtype=np.uint64)
    order.sort()  # equal k-mers side by side, in the order of the text
    kmers, places = (order >> _HALF).astype(np.uint32), order.astype(np.uint32)
    repeats = np.flatnonzero(kmers[1:] == kmers[:-1]) + 1
    if len(repeats):
        runs = np.flatnonzero(np.diff(repeats, prepend=-1) > 1)
        begins = np.repeat(repeats[runs], np.diff(runs, append=len(repeats)))
        kmers[repeats] += (repeats - begins + 1).astype(np.uint32) * np.uint32(0x9E3779B1)
    return _mix32(kmers), places


def fingerprint(text: str) -> np.ndarray:
    """One 32-bit entry for each hash function."""
    items, places = numbered_kmers(text)
    rows = np.arange(SKETCHES)
    values, at = [], []
    for start in range(0, len(items), _BLOCK):
        block = items[start:start + _BLOCK]
        hashed = _buffer[:SKETCHES * len(block)].reshape(SKETCHES, -1)
        np.multiply(_MULTIPLIERS, block, out=hashed)
        for _ in range(min(2, len(block))):
            least = hashed.argmin(1)
            values.append(hashed[rows, least])
            at.append(least + start)
            hashed[rows, least] = _LOW
    chosen = np.array(at)
    if len(at) > 2:
        chosen = np.take_along_axis(chosen, np.argsort(np.array(values), axis=0, kind="stable")[:2], 0)
    first, second = chosen[0], chosen[-1]
    swap = places[first] > places[second]
    first, second = np.where(swap, second, first), np.where(swap, first, second)
    return (mix((items[first].astype(np.uint64) << _HALF) + items[second]) >> _HALF).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    return float(np.mean(a == b))


def with_next_row(rows: DataFrame, id_col: str, tie_col: str) -> DataFrame:
    """Deal rows to sorted partitions in which each row is followed by its next.

    Rows are cut into ranges of the id.  The first row of each range is sent to
    the range before it as well (that of the first range to the last), marked
    by ``_next``.  Only range bounds and first keys, one for each range, pass
    through the driver; every row is shuffled once.
    """
    spark = rows.sparkSession
    parts = cpu_partitions(spark)
    steps = [i / parts for i in range(1, parts)] or [0.5]
    found = rows.agg(F.percentile_approx(id_col, steps, 10 * parts)).first()[0]
    bounds = np.unique(np.array(found or [0], np.int64))

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(), "right").astype(np.int32))

    ranged = rows.withColumn("_range", range_of(id_col))
    firsts = ranged.groupBy("_range").agg(F.min(F.struct(id_col, tie_col)).alias("_first"))
    firsts = sorted(firsts.collect())
    before = spark.createDataFrame(
        [(r["_range"], *r["_first"], firsts[i - 1]["_range"]) for i, r in enumerate(firsts)],
        "_r int, _id long, _tie long, _before int")
    heads = ranged.join(F.broadcast(before), (F.col("_range") == F.col("_r")) & (F.col(id_col) == F.col("_id"))
                        & (F.col(tie_col) == F.col("_tie")), "left")
    targets = F.when(F.col("_before").isNull(), F.array(F.struct(F.col("_range").alias("to"), F.lit(False).alias("next")))).otherwise(
        F.array(F.struct(F.col("_range").alias("to"), F.lit(False).alias("next")),
                F.struct(F.col("_before").alias("to"), F.lit(True).alias("next"))))
    dealt = heads.select(*rows.columns, F.explode(targets).alias("_t")).select(
        *rows.columns, F.col("_t.to").alias("_range"), F.col("_t.next").alias("_next"))
    return dealt.repartition(parts, "_range").sortWithinPartitions("_range", "_next", id_col, tie_col)


_OUT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each row, its edited text and its next row, in one pass."""
    last = None
    for batch in batches:
        out = []
        for doc_id, text, part, is_next in zip(*(batch.column(i) for i in range(4))):
            doc_id, text, part, is_next = doc_id.as_py(), text.as_py(), part.as_py(), is_next.as_py()
            print_ = fingerprint(text) if not is_next or last else None
            if last and last[3] == part:
                old_id, old, old_print, _ = last
                half = len(old) // 2
                edited = old[:len(old) - half] + text[:half]
                edited_print = fingerprint(edited)
                out.append((old_id, len(old), hashlib.sha256(edited.encode()).hexdigest(),
                            old_print.astype(">u4").tobytes().hex(), edited_print.astype(">u4").tobytes().hex(),
                            likeness(old_print, edited_print), likeness(old_print, print_)))
            last = None if is_next else (doc_id, text, print_, part)
        columns = list(zip(*out)) if out else [()] * 7
        types = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         [c.split()[0] for c in _OUT.split(", ")])


def neighbour_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, an edited form of it and the next text.

    The edited text has its last half replaced by the beginning of the next
    document in the order of ids (after the last: the first).  Rows with equal
    ids follow each other in the order of a hash of their text; a missing id
    comes first and is returned as null.  A missing text counts as empty.
    """
    prepare_workers(docs.sparkSession)
    lowest = -2 ** 63
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(lowest)).alias("doc_id"),
                       F.coalesce(text_col, F.lit("")).alias("text"), text_key(text_col).alias("tie"))
    compared = with_next_row(rows, "doc_id", "tie").select("doc_id", "text", "_range", "_next").mapInArrow(_compare, _OUT)
    return compared.withColumn("doc_id", F.when(F.col("doc_id") != lowest, F.col("doc_id")))


def run_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint all documents and measure how near edits and neighbours are."""
    return neighbour_fingerprints(read_documents(spark, root))
