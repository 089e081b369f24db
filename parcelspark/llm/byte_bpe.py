"""Byte-level BPE encoding and decoding of whole texts.

A long text is cut into chunks that several tasks pre-tokenize at once, each
chunk from its own start and a little into the next one.  Two neighbours may
disagree where the later one began inside a pre-token, but once they share a
boundary they agree from there on.  The text is cut anew at these boundaries and
its pieces are encoded, again by several tasks; their ids follow one another.
A text with two neighbours that share no boundary is encoded by one task.
Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from parcelspark.llm.common import prepare_workers, read_documents, tokenizer_path
from parcelspark.llm.piece_cache import PieceCache
from parcelspark.session import stored

#: The split pattern that belongs to the vocabulary.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters of a chunk, and how far it reads into the next one.
CHUNK, OVERLAP = 2 ** 18, 2 ** 10
#: Pre-tokens that a worker keeps; about 40 MB.
CACHED_PIECES = 200_000
ROWS_AT_ONCE = 500

_coders: dict[int, "ByteBpe"] = {}


def shared_boundary(text: str, pattern: regex.Pattern, chunk: int) -> int | None:
    """The first place from ``chunk`` on where a pre-token ends, whether ``text`` is read from its start or from there.

    The last characters could belong to a longer pre-token, so they do not
    count.  Blanks are split by what follows them, so no place after one is taken.
    """
    begins = set(accumulate(map(len, pattern.findall(text))))
    for at in accumulate(map(len, pattern.findall(text, chunk)), initial=chunk):
        if at in begins and at < len(text) - 2 and not regex.match(r"\s", text[at - 1]):
            return at
    return None


class ByteBpe:
    """Encoder and decoder of one vocabulary; the encoder is built when first used."""

    def __init__(self, rank_lines: bytes, pattern: str = PATTERN):
        tokens = (line.split() for line in rank_lines.splitlines())
        self.token_bytes = {int(rank): base64.b64decode(token) for token, rank in tokens}
        self.pattern = regex.compile(pattern)

    @cached_property
    def pieces(self) -> PieceCache:
        """Pre-token -> its ids."""
        import tiktoken

        coder = tiktoken.Encoding("byte-bpe", pat_str=self.pattern.pattern, special_tokens={},
                                  mergeable_ranks={token: rank for rank, token in self.token_bytes.items()})
        return PieceCache(lambda piece: np.array(coder.encode_ordinary(piece), "<u4").tobytes(), limit=CACHED_PIECES)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.pieces.__getitem__, self.pattern.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _coder(key: int, shared) -> ByteBpe:
    if key not in _coders:
        _coders.clear()
        _coders[key] = ByteBpe(shared.value)
    return _coders[key]


def _share(spark: SparkSession, rank_file: str):
    prepare_workers(spark)
    with open(rank_file, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())
    return shared, shared._jbroadcast.id()


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time, so that long results are passed on early."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _encoded(rows: DataFrame, rank_file: str) -> DataFrame:
    """``rows`` with their last column, a text, replaced by its ids."""
    shared, key = _share(rows.sparkSession, rank_file)
    fields = [*rows.schema.fields[:-1], StructField("ids", BinaryType())]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            coder = _coder(key, shared)
            ids = pa.array([coder.encode(text.as_py() or "") for text in part.columns[-1]], pa.binary())
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], ids], [f.name for f in fields])

    return rows.mapInArrow(encode, StructType(fields))


def _encoded_in_chunks(texts: DataFrame, rank_file: str, chunk: int, overlap: int) -> DataFrame:
    """(text_id, ids) for ``texts`` (text_id, text), all longer than a chunk and its overlap."""
    @F.pandas_udf("long")
    def boundary(windows: pd.Series) -> pd.Series:
        pattern = regex.compile(PATTERN)
        return pd.Series([shared_boundary(w, pattern, chunk) for w in windows], dtype="Int64")

    n = F.length("text")
    windows = texts.select("text_id", "text", F.explode(F.sequence(F.lit(0), n - chunk - overlap, F.lit(chunk))).alias("start")).select(
        "text_id", "start", F.substring("text", F.col("start") + 1, F.lit(chunk + overlap)).alias("window"))
    cuts = (windows.repartition("text_id", "start").select("text_id", (F.col("start") + boundary("window")).alias("cut"))
            .groupBy("text_id").agg(F.sort_array(F.collect_list("cut")).alias("cuts"), F.count(F.lit(1)).alias("windows")))
    cuts = cuts.select("text_id", F.when(F.size("cuts") == F.col("windows"), F.col("cuts")).otherwise(F.array().cast("array<long>")).alias("cuts"))
    pieces = texts.join(cuts, "text_id").select(
        "text_id", "text", F.inline(F.arrays_zip(F.concat(F.array(F.lit(0).cast("long")), "cuts").alias("begin"),
                                                 F.concat("cuts", F.array(n.cast("long"))).alias("end")))).select(
        "text_id", "begin", F.substring("text", (F.col("begin") + 1).cast("int"), (F.col("end") - F.col("begin")).cast("int")).alias("piece"))
    parts = F.sort_array(F.collect_list(F.struct("begin", F.hex("ids").alias("ids"))))
    return (_encoded(pieces.repartition("text_id", "begin"), rank_file).groupBy("text_id")
            .agg(F.unhex(F.array_join(parts["ids"], "")).alias("ids")))


def encode_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
                     chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """(id, ids): the token ids of every text as packed 32-bit integers; a missing text has none.

    A long text that several rows hold is encoded once.
    """
    is_long = F.coalesce(F.length(text_col) > chunk + overlap, F.lit(False))
    keyed = docs.filter(is_long).select(F.col(id_col).alias("id"), F.sha2(text_col, 256).alias("text_id"), F.col(text_col).alias("text"))
    texts = stored(keyed.select("text_id", "text").dropDuplicates(["text_id"]), "long-texts")
    long = keyed.select("id", "text_id").join(_encoded_in_chunks(texts, rank_file, chunk, overlap), "text_id")
    return _encoded(docs.filter(~is_long).select(id_col, text_col), rank_file).unionByName(
        long.select(F.col("id").alias(id_col), "ids"))


def decode_documents(encoded: DataFrame, rank_file: str, id_col: str = "doc_id") -> DataFrame:
    """(id, ids, decoded): the bytes that the ids stand for."""
    shared, key = _share(encoded.sparkSession, rank_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _slices(batches):
            coder = _coder(key, shared)
            decoded = pa.array([coder.decode(ids.as_py()) for ids in rows.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([*rows.columns, decoded], [id_col, "ids", "decoded"])

    return encoded.select(id_col, "ids").mapInArrow(
        decode, StructType([encoded.schema[id_col], StructField("ids", BinaryType()), StructField("decoded", BinaryType())]))


def run_byte_bpe(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents, decode the ids again, and give digests of both."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    coded = decode_documents(encode_documents(read_documents(spark, root), ranks), ranks)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
