"""Near duplicates by one-permutation MinHash, banded buckets and stars.

A document's set holds its distinct runs of five words (ASCII upper case read as
lower case); a shorter document is one run.  One hash of each run is enough for
all bins of the signature: the run's high bits choose the bin, the smallest hash
in it stays, and an empty bin borrows from a full one chosen by a fixed random
order (optimal densification).  Groups of bins make bucket keys.

Documents with equal sets are one node from the start.  Within a bucket, nodes
are linked to two centres only, as stars, so the number of candidates grows with
the bucket and not with its square.  All links are confirmed on the full sets.

A star can miss the link of two nodes that are both unlike its centre.  Nodes
in buckets that are still of several components are therefore compared once
more, by their rarest runs: two sets that are similar enough must share one of
those, however common the rest of their text is.  This finds every such link
without comparing all pairs of a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.llm.common import list_array, prepare_workers, read_documents, row_key, whole_row
from parcelspark.llm.text_hashes import mix, sequence_hashes, word_hashes
from parcelspark.operators.components import smallest_reachable
from parcelspark.operators.skew import join_group_totals
from parcelspark.session import stored

SHINGLE_WORDS = 5
#: Linked when 100 * intersection >= SIMILAR_PERCENT * union.
SIMILAR_PERCENT = 75
#: With 32 buckets of 4 bins, a pair at the limit shares none once in 200,000.
BANDS, ROWS = 32, 4
BINS = BANDS * ROWS

_SHIFT = np.uint64(64 - BINS.bit_length() + 1)
_ORDER = np.argsort(mix(np.arange(1, BINS * BINS + 1, dtype=np.uint64)).reshape(BINS, BINS), axis=1)
_ODD = mix(np.arange(1, BINS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_set(text: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words (none without words)."""
    hashes = word_hashes(text.encode().lower())
    return np.unique(sequence_hashes(hashes, min(words, max(len(hashes), 1))))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin, empty bins filled from full ones."""
    bins = (shingles >> _SHIFT).astype(np.int64)
    first = np.searchsorted(bins, np.arange(BINS))
    full = first < len(bins)
    full[full] = bins[first[full]] == np.flatnonzero(full)
    source = _ORDER[np.arange(BINS), full[_ORDER].argmax(1)]
    return shingles[first[np.where(full, np.arange(BINS), source)]]


def bucket_keys(shingles: np.ndarray) -> np.ndarray:
    groups = (signature(shingles) * _ODD).reshape(BANDS, ROWS).sum(1, dtype=np.uint64)
    return mix(groups + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def similar(a: np.ndarray, b: np.ndarray, percent: int = SIMILAR_PERCENT) -> bool:
    small, large = sorted((a, b), key=len)
    if 100 * len(small) < percent * len(large):
        return False
    place = np.searchsorted(large, small)
    place[place == len(large)] = 0
    common = int((large[place] == small).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, names, buckets = [], [], []
        for text in batch.column(2):
            shingles = shingle_set(text.as_py())
            sizes.append(len(shingles))
            names.append(int(mix(mix(shingles).sum(keepdims=True)).view(np.int64)[0]) if len(shingles) else None)
            buckets.append(bucket_keys(shingles) if len(shingles) else np.empty(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
             list_array(buckets, pa.int64())], ["doc_id", "key", "n_shingles", "set_id", "buckets"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether the full sets of each pair are similar; a set repeated in a row is built once."""
    last, shingles = None, None
    for batch in batches:
        src, keep = batch.column(0).to_pylist(), []
        for i, node in enumerate(src):
            if node != last:
                last, shingles = node, shingle_set(batch.column(2)[i].as_py())
            keep.append(similar(shingles, shingle_set(batch.column(3)[i].as_py())))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(keep, pa.bool_())],
                                         ["src", "dst", "linked"])


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (src, dst) that are similar, decided on the whole texts."""
    both = (pairs.join(texts.select(F.col("set_id").alias("dst"), F.col("text").alias("dst_text")), "dst")
            .join(texts.select(F.col("set_id").alias("src"), F.col("text").alias("src_text")), "src"))
    return stored(both.select("src", "dst", "src_text", "dst_text").mapInArrow(
        _confirm, "src long, dst long, linked boolean").filter("linked").select("src", "dst"), "links")


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text.as_py()).view(np.int64) for text in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), list_array(sets, pa.int64())],
                                         ["set_id", "component", "shingles"])


def pairs_by_rare_shingles(texts: DataFrame) -> DataFrame:
    """All pairs of different components that can be similar.

    ``texts`` has set_id, component and text.  In each set, runs are put in
    the order of how many sets hold them.  Similar sets share one of their first
    (100 - SIMILAR_PERCENT) percent, and from there on enough runs must be left.
    """
    sets = stored(texts.select("set_id", "component", "text").mapInArrow(
        _shingles, "set_id long, component long, shingles array<long>"), "sets")
    single = sets.select("set_id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = join_group_totals(single, "shingle", {"held": F.count(F.lit(1))}, min_rows=2)
    order = shared.groupBy("set_id", "component", "n").agg(
        F.sort_array(F.collect_list(F.struct("held", "shingle"))).alias("runs"))
    alone = F.col("n") - F.size("runs")  # runs that no other set holds come first
    prefix = F.floor(F.col("n") * (100 - SIMILAR_PERCENT) / 100) + 1 - alone
    first = stored(order.filter(prefix > 0).select(
        "set_id", "component", "n", alone.alias("alone"), F.posexplode(F.slice("runs", F.lit(1), prefix.cast("int"))).alias("at", "run"))
        .select("set_id", "component", "n", (F.col("n") - F.col("alone") - F.col("at")).alias("left"),
                F.col("run.shingle").alias("shingle")), "rare-shingles")
    a, b = first.alias("a"), first.alias("b")
    needed = SIMILAR_PERCENT * (F.col("a.n") + F.col("b.n"))
    return (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.set_id") < F.col("b.set_id"))
                   & (F.col("a.component") != F.col("b.component"))
                   & ((100 + SIMILAR_PERCENT) * F.least("a.left", "b.left") >= needed))
            .select(F.col("a.set_id").alias("src"), F.col("b.set_id").alias("dst")).distinct())


def _grouped(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, key, n_shingles, component_id, kept) for every document."""
    prepare_workers(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), row_key(id_col, text_col).alias("key"),
                       F.coalesce(text_col, F.lit("")).alias("text"))
    described = stored(rows.mapInArrow(
        _describe, "doc_id long, key long, n_shingles long, set_id long, buckets array<long>"), "signatures")
    nodes = stored(described.filter("n_shingles > 0").groupBy("set_id").agg(
        F.min("key").alias("key"), F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")), "sets")
    stars = stored(join_group_totals(nodes.select("set_id", F.explode("buckets").alias("bucket")), "bucket",
                                     {"low": F.min("set_id"), "high": F.max("set_id")}, min_rows=2), "stars")
    bearers = nodes.join(stars.select("set_id").distinct(), "set_id").select("set_id", "key")
    texts = stored(rows.join(bearers, "key").select("set_id", "text").dropDuplicates(["set_id"]), "candidates")
    links = confirmed(stars.select(F.explode(F.array("low", "high")).alias("src"), F.col("set_id").alias("dst"))
                      .filter("src != dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
                      .distinct(), texts)
    part = stored(smallest_reachable(links), "components")

    member = stars.join(part, stars["set_id"] == part["id"], "left").select(
        "set_id", "bucket", F.coalesce("component", "set_id").alias("component"))
    split = member.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    unsettled = (member.join(split.filter("low != high"), "bucket").select("set_id", "component").distinct())
    more = confirmed(pairs_by_rare_shingles(texts.join(unsettled, "set_id")), texts)
    part = stored(smallest_reachable(part.select(F.col("component").alias("src"), F.col("id").alias("dst")).unionByName(more)),
                  "components")

    named = nodes.join(part, nodes["set_id"] == part["id"], "left").select(
        "set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = stored(named.join(least, "component").select("set_id", "component_id"), "set-components")
    return (described.join(named, "set_id", "left")
            .select("doc_id", "key", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id"))
                    .otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its set's size, its component and whether it is kept.

    A component is named by its smallest id, and the rows with that id are kept.
    Documents without words are linked with nothing.  Rows without an id are
    grouped with the others and kept only where no document of the group has one.
    """
    return _grouped(docs, id_col, text_col).drop("key").withColumnRenamed("doc_id", id_col)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each group, with all its columns.

    Rows that repeat both an id and its text stay together.
    """
    gone = _grouped(docs, id_col, text_col).filter(~F.col("kept")).select("key").distinct()
    return docs.select(whole_row(docs).alias("row"), row_key(id_col, text_col).alias("key")).join(gone, "key", "left_anti").select("row.*")


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents by near-equal text and keep one of each group."""
    return near_duplicates(read_documents(spark, root))
