"""Removal of passages that occur more than once, by level-wise doubling.

A long passage can only be repeated if the shorter ones inside it are.  The
search therefore starts with short windows and extends those that are repeated
to about twice their length, until the wanted length is reached or nothing is
left.  On the first level only the windows with the smallest hash within reach
are compared: two equal long passages choose the same ones, so none is missed,
and about one window in ten is shuffled.

Windows are compared over the whole corpus as it is read, also within one
document.  Overlapping repeats are removed together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.llm.common import list_array, prepare_workers, read_documents, row_key, whole_row
from parcelspark.llm.text_hashes import sequence_hashes, word_hashes
from parcelspark.operators.skew import join_group_totals
from parcelspark.session import stored

WINDOW_WORDS = 35
#: Windows of up to so many words are compared without a shorter level before.
FIRST_LEVEL = 24


def levels(window: int) -> list[int]:
    """Window lengths from the first level up, each about twice the one before."""
    lengths = [window]
    while lengths[0] > FIRST_LEVEL:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def _sliding(best: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = best(values[:-span], values[span:])
        span *= 2
    return best(values[:len(values) - width + span], values[width - span:]) if span < width else values


def anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the smallest hash of some ``width`` in a row."""
    if len(hashes) < width:
        return np.empty(0, np.int64)
    least = np.pad(_sliding(np.minimum, hashes, width), width - 1)
    return np.flatnonzero(_sliding(np.maximum, least, width) == hashes)


def _windows(words: np.ndarray, first: int, length: int, reach: int, survivors: np.ndarray | None) -> np.ndarray:
    """Starts of the windows of ``length`` words that can be repeated.

    ``survivors`` are the starts repeated at the level before (``first`` words).
    After the first level one anchor inside is enough; later on both ends of a
    window must have survived.
    """
    n = len(words) - length + 1
    if n < 1:
        return np.empty(0, np.int64)
    alive = np.zeros(len(words) + 1, np.int64)
    alive[survivors] = 1
    if reach:
        count = np.concatenate([[0], np.cumsum(alive)])
        return np.flatnonzero(count[reach:reach + n] > count[:n])
    return np.flatnonzero(alive[:n] & alive[length - first:length - first + n])


def _kept(text: bytes, starts: np.ndarray, window: int) -> tuple[int, bytes]:
    """Words removed, and the others joined by one space."""
    words = text.split()
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + window, -1)
    covered = np.cumsum(edge[:-1]) > 0
    return int(covered.sum()), b" ".join(w for w, gone in zip(words, covered.tolist()) if not gone)


def _repeated(windows: DataFrame) -> DataFrame:
    """(key, starts): the windows whose words start at two or more places."""
    single = windows.select("key", F.explode(F.arrays_zip("hashes", "starts")).alias("w")).select(
        "key", F.col("w.hashes").alias("hash"), F.col("w.starts").alias("start"))
    return join_group_totals(single, "hash", {}, min_rows=2).groupBy("key").agg(F.collect_set("start").alias("starts"))


def _search(docs: DataFrame, window: int, id_col: str, text_col: str, with_text: bool) -> tuple[DataFrame, DataFrame]:
    """(id, key, n_words, sha) of every row, and (key, n_removed, kept) of those with repeated
    passages, where ``kept`` is the cleaned text or its digest."""
    prepare_workers(docs.sparkSession)
    lengths = levels(window)
    reach = (lengths[1] if len(lengths) > 1 else lengths[0]) - lengths[0] + 1
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, starts, hashes = [], [], [], []
            for text in batch.column(2):
                data = text.as_py().encode()
                words = word_hashes(data)
                found = sequence_hashes(words, lengths[0])
                at = anchors(found, reach)
                counts.append(len(words))
                digests.append(hashlib.sha256(b" ".join(data.split())).digest())
                starts.append(at)
                hashes.append(found[at].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 list_array(starts, pa.int32()), list_array(hashes, pa.int64())],
                ["id", "key", "n_words", "sha", "starts", "hashes"])

    def extend(first: int, length: int, reach: int) -> Callable:
        def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                starts, hashes = [], []
                for text, survivors in zip(batch.column(1), batch.column(2)):
                    words = word_hashes(text.as_py().encode())
                    at = _windows(words, first, length, reach, survivors.values.to_numpy())
                    starts.append(at)
                    hashes.append(sequence_hashes(words, length)[at].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), list_array(starts, pa.int32()), list_array(hashes, pa.int64())],
                    ["key", "text", "starts", "hashes"])
        return windows

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [_kept(text.as_py().encode(), starts.values.to_numpy(), window)
                    for text, starts in zip(batch.column(1), batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([k[0] for k in kept], pa.int64()),
                 pa.array([k[1].decode() if with_text else hashlib.sha256(k[1]).digest() for k in kept], pa.string() if with_text else pa.binary())],
                ["key", "n_removed", "kept"])

    texts = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("key"),
                        F.coalesce(text_col, F.lit("")).alias("text"))
    scanned = stored(texts.mapInArrow(
        scan, f"id {id_type}, key long, n_words long, sha binary, starts array<int>, hashes array<long>"), "windows")
    texts, survivors = texts.select("key", "text"), _repeated(scanned)
    for step, (first, length) in enumerate(zip(lengths, lengths[1:])):
        windows = stored(texts.join(survivors, "key").select("key", "text", "starts").mapInArrow(
            extend(first, length, 0 if step else reach),
            "key long, text string, starts array<int>, hashes array<long>").filter("size(starts) > 0"), "windows")
        texts, survivors = windows.select("key", "text"), _repeated(windows)
    removed = (texts.join(survivors, "key").select("key", "text", "starts")
               .mapInArrow(remove, f"key long, n_removed long, kept {'string' if with_text else 'binary'}").dropDuplicates(["key"]))
    return scanned.select("id", "key", "n_words", "sha"), removed


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """All rows and columns, with repeated passages cut from the texts.

    In a text that loses words the others are joined by one space; all other texts
    stay as they are.
    """
    _, removed = _search(docs, window, id_col, text_col, True)
    rows = docs.select(whole_row(docs).alias("row"), row_key(id_col, text_col).alias("key")).join(removed, "key", "left")
    return rows.select(F.col("row").withField(f"`{text_col}`", F.coalesce("kept", F.col("row")[text_col])).alias("row")).select("row.*")


def without_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id",
                              text_col: str = "text") -> DataFrame:
    """Words, removed words and a digest of what is kept, for every document.

    A missing text has no words.  Fully repeated rows count as two places, so
    their long passages are removed from both.
    """
    scanned, removed = _search(docs, window, id_col, text_col, False)
    return (scanned.join(removed, "key", "left")
            .select(F.col("id").alias(id_col), "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
                    F.lower(F.hex(F.coalesce("kept", "sha"))).alias("kept_sha256")))


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Remove passages of 35 words and more that occur twice among all documents."""
    return without_repeated_passages(read_documents(spark, root))
