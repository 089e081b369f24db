"""Best-fit packing of documents into training sequences, planned on lengths.

Documents are tokenized, closed with an end token and cut only if they exceed
a sequence.  How many pieces there are of each length is all the plan needs:
best-fit decreasing over these counts gives, for every length, runs of slots
(sequence and offset).  Its size depends on the sequence length alone, not on
the corpus.  Each piece then takes the slot whose number is the piece's rank
among those of its length.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelspark.llm.common import list_array, prepare_workers, read_documents, tokenizer_path
from parcelspark.llm.piece_cache import PieceCache
from parcelspark.session import stored

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
#: Ranks within a length stay below this power of two.
_RANK_BITS = 44

_encoders: dict[int, "WordEncoder"] = {}


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write the 256 bytes: printable
    bytes stand for themselves, the others for the letters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordEncoder:
    """Encodes texts word by word, with a cache of words.

    The new words of a text are encoded together by the vocabulary's merge
    ranks, with a zero byte as the end of a word.  That gives the tokenizer's own
    ids as long as merges are numbered in their order; all other pieces, and all
    pieces of vocabularies where that isn't so, go through the tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.words = PieceCache(
            lambda word: np.array(tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes(), fold_case=True)
        self.ranks = self._rank_coder(json.loads(tokenizer_json)["model"])

    def _rank_coder(self, model: dict):
        import tiktoken

        vocabulary, letters = model["vocab"], _byte_letters()
        merged = [vocabulary["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
        if model.get("end_of_word_suffix") != "</w>" or merged != list(range(512, 512 + len(merged))):
            return None
        tokens = {}
        for token, i in vocabulary.items():
            if i < 512 + len(merged):
                stem = token.removesuffix("</w>")
                tokens[bytes(letters[c] for c in stem) + b"\0" * (stem != token)] = i
        self.is_end = np.zeros(len(vocabulary), bool)
        self.is_end[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        return tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=tokens, special_tokens={})

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        pieces = text.replace("\n", " ").split(" ")
        if self.ranks and (new := self.words.new_words(pieces)):
            self.words.make_room()
            ids = np.array(self.ranks.encode_ordinary("\0".join(new) + "\0"), "<u4")
            packed, start = ids.tobytes(), 0
            for word, end in zip(new, (4 * np.flatnonzero(self.is_end[ids]) + 4).tolist(), strict=True):
                self.words[word] = packed[start:end]
                start = end
        return b"".join(map(self.words.__getitem__, pieces))


def _encoder(key: int, shared) -> WordEncoder:
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(shared.value)
    return _encoders[key]


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, id_col: str, text_col: str,
                     capacity: int, with_ids: bool = False) -> DataFrame:
    """The pieces of every document, numbered within their block and length.

    The tokenizer must drop blanks and never join text across them; every word
    is then encoded once a worker.  Written before use, so that the blocks and
    ranks of a repeated task cannot differ between readers.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    key = shared._jbroadcast.id()
    id_type = docs.schema[id_col].dataType.simpleString()
    end = np.array([END_TOKEN], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(key, shared).encode
        block, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows: list[tuple] = []
            parts: list[np.ndarray] = []
            for doc, text in enumerate(batch.column(1)):
                ids = encode(text.as_py() or "") + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start:start + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc, piece, start // 4, length, zlib.crc32(part), seen[length]))
                    seen[length] += 1
                    if with_ids:
                        parts.append(np.frombuffer(part, "<i4"))
            doc, piece, start, length, crc, rank = zip(*rows) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc, pa.int64())), pa.array(piece, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (start, length, crc, rank)),
                 pa.array([block] * len(rows), pa.int32()), *([list_array(parts, pa.int32())] if with_ids else [])],
                ["id", "piece", "start", "length", "ids_crc32", "rank", "block", *(["ids"] if with_ids else [])])

    return stored(docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(
        cut, f"id {id_type}, piece int, start long, length long, ids_crc32 long, rank long, block int"
        + ", ids array<int>" * with_ids), "pieces")


def best_fit_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Slots for ``counts[length]`` pieces of each length, longest first.

    Each piece goes to the fullest open sequence that still has room.  Since
    pieces of one length are alike, whole groups of equally full sequences are
    filled at once.  Returns runs (length, first rank, first sequence, pieces
    for each sequence, first offset), sorted by length and rank.
    """
    room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # free tokens -> (first sequence, how many)
    runs, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        for free in range(length, capacity + 1):
            each = free // length
            if free == capacity and rank < total:
                more = -(-(total - rank) // each)
                room[free].append((opened, more))
                opened += more
            while room[free] and rank < total:
                first, n = room[free].pop()
                full = min(n, (total - rank) // each)
                for start, many, take in ((first, full, each), (first + full, min(1, n - full), total - rank - full * each)):
                    if many and take:
                        runs.append((length, rank, start, take, capacity - free))
                        room[free - take * length].append((start, many))
                        rank += many * take
                        first, n = first + many, n - many
                if n:
                    room[free].append((first, n))
            if rank == total:
                break
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Place every piece of every document: sequence_id and offset.

    ``with_ids`` adds the piece's token ids, from which :func:`training_sequences`
    makes whole sequences.

    A missing or empty text is one piece holding the end token alone.  Repeated
    rows are packed each on their own; other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    pieces = tokenized_pieces(docs, tokenizer_file, id_col, text_col, capacity, with_ids)
    blocks = stored(pieces.groupBy("length", "block").count(), "piece-counts")
    counts = {r["length"]: r["n"] for r in blocks.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(best_fit_plan(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        runs, length, rank = plan.value, length.to_numpy(), rank.to_numpy()
        run = runs[np.searchsorted((runs[:, 0] << _RANK_BITS) + runs[:, 1], (length << _RANK_BITS) + rank, "right") - 1]
        sequence, place = np.divmod(rank - run[:, 1], run[:, 3])
        return pd.DataFrame({"sequence_id": run[:, 2] + sequence, "offset": run[:, 4] + place * length})

    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = blocks.select("length", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    return (pieces.join(firsts, ["length", "block"])
            .withColumn("slot", slot("length", F.col("rank") + F.col("first")))
            .select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "slot.*", *(["ids"] if with_ids else [])))


def training_sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the token ids of every sequence, from pieces packed ``with_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def run_packing(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into as few training sequences as best-fit finds."""
    return pack_documents(read_documents(spark, root), tokenizer_path("word_bpe_49k.json", tokenizer_dir))
