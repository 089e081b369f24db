"""Token counts of documents by a two-tier lookup inside the map tasks.

A text is cut where a run of blanks begins; no pre-token of a byte-level BPE
crosses such a cut, so the counts of the pieces add up to that of the text.
Tier one is a broadcast table of the lengths of the pieces that occur most in
the documents.  Tier two is a cache in each worker, filled by encoding the
pieces that the table lacks.  No piece is ever shuffled: the frequent ones are
found by sketches of fixed size, which each task fills and Spark merges.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.llm.common import prepare_workers, read_documents, tokenizer_path
from parcelspark.llm.piece_cache import PieceCache

#: Documents with more tokens than this are flagged.
TOKEN_LIMIT = 512

#: The characters with Unicode's White_Space property.
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = re.compile(f"[{_BLANK}]*[^{_BLANK}]+|[{_BLANK}]+")

#: Pieces in the broadcast table, and pieces that a sketch counts to find them.
FREQUENT, TRACKED = 8_192, 16_384
#: Longer pieces are never in the table, which bounds its size.
LONGEST = 64
#: Sketches left after the first of two merges, so that no task reads one from every task.
MERGED = 256

_caches: dict[int, PieceCache] = {}


def frequent_pieces(docs: DataFrame, text_col: str = "text") -> list[str]:
    """The pieces that occur most in all texts, at most ``FREQUENT``.

    The sketches may miss pieces near the end of the list; these are then
    encoded by the workers like all others.
    """
    pieces = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(PIECES.pattern), F.lit(0))).alias("piece"))
    sketches = (pieces.filter(F.length("piece") <= LONGEST).groupBy((F.spark_partition_id() % MERGED).alias("part"))
                .agg(F.expr(f"approx_top_k_accumulate(piece, {TRACKED})").alias("sketch")))
    top = sketches.groupBy(F.lit(True)).agg(F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch")).select(
        F.inline(F.expr(f"approx_top_k_estimate(sketch, {FREQUENT})")))
    return [row["item"] for row in top.collect()]


def _cache(key: int, shared) -> PieceCache:
    if key not in _caches:
        from tokenizers import Tokenizer

        tokenizer_json, lengths = shared.value
        tokenizer = Tokenizer.from_str(tokenizer_json)
        _caches.clear()
        _caches[key] = PieceCache(lambda piece: len(tokenizer.encode(piece, add_special_tokens=False).ids), lengths)
    return _caches[key]


def token_count(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> Column:
    """Number of tokens of each text of ``docs`` (null: 0), special strings in it
    included as the tokenizer handles them by default."""
    from tokenizers import Tokenizer

    prepare_workers(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    pieces = frequent_pieces(docs, text_col)
    encoded = Tokenizer.from_str(tokenizer_json).encode_batch(pieces, add_special_tokens=False)
    lengths = {piece: len(e.ids) for piece, e in zip(pieces, encoded)}
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, lengths))
    key = shared._jbroadcast.id()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        length = _cache(key, shared).__getitem__
        for texts in batches:
            yield pd.Series([sum(map(length, PIECES.findall(t))) for t in texts], dtype="int64")

    return count(F.coalesce(text_col, F.lit("")))


def document_token_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                          text_col: str = "text", limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every document; missing texts count as empty."""
    counted = docs.select(
        id_col, F.octet_length(F.coalesce(text_col, F.lit(""))).cast("long").alias("n_bytes"),
        token_count(docs, tokenizer_file, text_col).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count the tokens of all documents, to budget training data."""
    return document_token_counts(read_documents(spark, root), tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
