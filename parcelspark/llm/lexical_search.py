"""Ranked search by terms with blocked posting lists.

Documents are indexed by the terms of the queries.  Each worker reads its documents
in segments.  In a segment, every term's posting list is clustered into blocks of
similar documents, and each block keeps the largest weight that any of its
documents gives to each term.  The sum of these over a query's terms bounds the
scores in the block, so a block is skipped only when none of its documents can
reach the query's best so far; all others are scored.

Lists of common terms are left unread for a query when all of them together could
not lift a document among its best.  No step drops a document that could be in the
result, so it equals that of scoring every document.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelspark.llm.common import list_array, prepare_workers, read_documents
from parcelspark.llm.text_hashes import END, token_streams, word_hashes
from parcelspark.session import stored
from parcelspark.sources.tables import read_table

TOP = 10
#: Queries that are answered in one pass over the index.
QUERIES = 1000
#: Largest number of documents in a block.
BLOCK = 32
#: Weights (documents by terms) held at a time.
CELLS = 2 ** 23
SEGMENT = 2048

_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def _clean(text: bytes) -> bytes:
    """Terms in lower case, parted by spaces."""
    return text.translate(_LETTERS)


def _index(terms: np.ndarray):
    """Rows (id, text) to (id, n, terms, counts): the length in terms, and how often the indexed ones occur."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, tokens in token_streams(batches, _clean):
            ends = np.flatnonzero(tokens == END)
            at = np.searchsorted(terms, tokens)
            at[at == len(terms)] = 0
            hits = np.flatnonzero(terms[at] == tokens)
            cells, counts = np.unique(np.searchsorted(ends, hits) * len(terms) + at[hits], return_counts=True)
            cuts = np.searchsorted(cells // len(terms), np.arange(1, len(ends)))
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array(np.diff(ends, prepend=-1) - 1), list_array(np.split(cells % len(terms), cuts), pa.int32()),
                list_array(np.split(counts, cuts), pa.int32())], ["id", "n", "terms", "counts"])
    return index


def cluster_blocks(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, starts): documents sorted into blocks of similar ones, and where each block starts.

    Documents join the most similar of some of them, taken at even distances.
    """
    n = len(vectors)
    if n <= BLOCK:
        return np.arange(n), np.zeros(1, np.int64)
    pivots = vectors[::BLOCK].T
    group = (vectors @ (pivots / np.maximum(np.linalg.norm(pivots, axis=0), 1e-9))).argmax(axis=1)
    order = np.argsort(group, kind="stable")
    group = group[order]
    first = np.flatnonzero(np.diff(group, prepend=-1))
    within = np.arange(n) - np.repeat(first, np.diff(first, append=n))
    return order, np.flatnonzero(within % BLOCK == 0)


class _Best:
    """The best documents so far for each query."""

    def __init__(self, queries: int, top: int):
        self.rows: list[list] = [[] for _ in range(queries)]
        self.least = np.ones(queries)  # a score must be above 0
        self.top = top

    def add(self, scores: np.ndarray, ids: pa.Array) -> None:
        for q in np.flatnonzero(scores.max(axis=0, initial=0) >= self.least):
            own = scores[:, q]
            good = np.flatnonzero(own >= self.least[q])
            if len(good) > self.top:
                good = good[own[good] >= np.partition(own[good], -self.top)[-self.top]]
            found = [(-own[i], (x := ids[i].as_py()) is None, x) for i in good]
            self.rows[q] = heapq.nsmallest(self.top, self.rows[q] + found)
            if len(self.rows[q]) == self.top:
                self.least[q] = -self.rows[q][-1][0]


def search_segment(weights: np.ndarray, member: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Scores (documents by queries); those that cannot reach ``least`` may be 0.

    ``weights`` has a row for each document and a column for each term; ``member``
    (terms by queries) is 1 where a query holds a term.  All numbers are whole and
    below 2 ** 53, so the products are exact.
    """
    scores = np.zeros((len(weights), member.shape[1]))
    holds = weights > 0
    common = np.argsort(-holds.sum(axis=0), kind="stable")
    # A query's most common terms stay unread as long as they cannot reach ``least`` by themselves.
    reach = np.cumsum(member[common] * weights.max(axis=0)[common, None], axis=0)
    read = np.zeros(member.shape, bool)
    read[common] = (member[common] > 0) & (reach >= least)
    for term in np.flatnonzero(read.any(axis=1) & holds.any(axis=0)):
        queries = np.flatnonzero(read[term])
        asked = member[:, queries]
        columns = np.flatnonzero(asked.any(axis=1))
        asked = asked[columns]
        postings = np.flatnonzero(holds[:, term])
        vectors = weights[np.ix_(postings, columns)]
        order, starts = cluster_blocks(vectors)
        vectors = vectors[order]
        open_ = ((np.maximum.reduceat(vectors, starts) @ asked) >= least[queries]).any(axis=1)
        kept = np.repeat(open_, np.diff(starts, append=len(order)))
        if kept.any():
            scores[np.ix_(postings[order[kept]], queries)] = vectors[kept] @ asked
    return scores


def _search(rare: np.ndarray, member: np.ndarray, documents: int, length: int, top: int):
    """Index rows to the best (query, id, score) of each task."""
    height = max(1, min(SEGMENT, CELLS // max(1, len(rare))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, id_type = _Best(member.shape[1], top), None
        for batch in batches:
            id_type = batch.schema.field(0).type
            for start in range(0, batch.num_rows, height):
                ids, n, terms, counts = batch.slice(start, height).columns
                row = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy())
                damping = 10 + 90 * n.to_numpy().astype(np.int64) * documents // max(length, 1)
                tf, term = counts.flatten().to_numpy().astype(np.int64), terms.flatten().to_numpy()
                weights = np.zeros((len(ids), len(rare)))
                weights[row, term] = rare[term] * (10 ** 9 * tf // (1000 * tf + 8 * damping[row]))
                best.add(search_segment(weights, member, best.least), ids)
        found = [(q, i, -s) for q, rows in enumerate(best.rows) for s, _, i in rows]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int32()), pa.array([f[1] for f in found], id_type),
                                              pa.array([int(f[2]) for f in found], pa.int64())], ["query", "id", "score"])
    return search


def ranked_search(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  query_id: str = "item_id", query_text: str = "text", top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring documents of each query, above a score of 0.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII,
    with A-Z in lower case.  Equal scores rank by ascending id.  Columns: ``query_id``,
    rank, ``id_col``, score.  Missing texts have no terms, and queries without terms
    no rows; a query row that is repeated counts once.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id).alias("item"), F.col(query_text).alias("text")).filter("text IS NOT NULL").distinct()
    results, block = [], []
    for row in asked.toLocalIterator():
        block.append((row["item"], np.unique(word_hashes(_clean(row["text"].encode())))))
        if len(block) == QUERIES:
            results.append(_answer(texts, block, asked.schema["item"], top))
            block = []
    if block or not results:
        results.append(_answer(texts, block, asked.schema["item"], top))
    return reduce(DataFrame.unionByName, results).select(F.col("item").alias(query_id), "rank", F.col("id").alias(id_col), "score")


def _answer(texts: DataFrame, block: list, item: T.StructField, top: int) -> DataFrame:
    spark = texts.sparkSession
    terms = np.unique(np.concatenate([np.empty(0, np.uint64), *(t for _, t in block)]))
    id_field = T.StructField("id", texts.schema["id"].dataType)
    if not len(terms):
        return spark.createDataFrame([], T.StructType([item, T.StructField("rank", T.IntegerType()), id_field, T.StructField("score", T.LongType())]))
    lists = T.ArrayType(T.IntegerType())
    index = stored(texts.mapInArrow(_index(terms), T.StructType([
        id_field, T.StructField("n", T.LongType()), T.StructField("terms", lists), T.StructField("counts", lists)])), "lexical-index")
    documents, length = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(terms), np.int64)
    for r in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[r["term"]] = r["count"]
    rare = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
    member = np.zeros((len(terms), len(block)))
    for q, (_, own) in enumerate(block):
        member[np.searchsorted(terms, own), q] = 1
    found = index.mapInArrow(_search(rare, member, documents, length, top), T.StructType([
        T.StructField("query", T.IntegerType()), id_field, T.StructField("score", T.LongType())]))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    names = spark.createDataFrame([(q, i) for q, (i, _) in enumerate(block)], T.StructType([T.StructField("query", T.IntegerType()), item]))
    return (found.withColumn("rank", rank).filter(F.col("rank") <= top).join(F.broadcast(names), "query")
            .select("item", "rank", "id", "score"))


def run_benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return ranked_search(read_documents(spark, root), read_table(spark, root, "benchmark"))
