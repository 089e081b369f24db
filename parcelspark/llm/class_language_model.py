"""Text scores from a Brown class-based bigram language model.

Exchange clustering sorts frequent words into classes: in each round, every word
moves to the class in which its neighbours' classes become most probable.  A
token's probability is that of its class after the class before it, times that of
the word within its class.  Rare and unknown words are one class, the end of a
text another.

A word is frequent when it makes up a given share of all tokens, so there can
only be so many frequent words, whatever the size of the corpus.  They go to every
worker; the counts of all others stay in a table, which is joined to the tokens
that need it.  All counts cover all training texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelspark.llm.common import prepare_workers, read_documents
from parcelspark.llm.text_hashes import END, token_streams
from parcelspark.session import stored

#: Words of at least this share of the tokens are known to every worker: 2 ** 21 at most.
KNOWN_SHARE = 2.0 ** -21
#: Words of at least this share of the tokens are clustered: 2 ** 16 at most.
CLUSTERED_SHARE = 2.0 ** -16
CLASSES = 64
#: Rounds of the exchange; each word may move in every second one.
ROUNDS = 10
#: Weight of the classes' own frequencies in the transitions from one class.
PRIOR = 20.0


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, tokens in token_streams(batches, bytes.lower):
        words, n = np.unique(tokens, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


def _find(words: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Place of each token in the sorted ``words``; their number if it is not there."""
    at = np.searchsorted(words, tokens)
    at[at == len(words)] = 0
    return np.where(words[at] == tokens, at, len(words)) if len(words) else at


def word_pairs(texts: DataFrame, clustered: np.ndarray) -> DataFrame:
    """Rows (a, b, n): how often word ``b`` follows ``a``, as places in ``clustered``."""
    shared = texts.sparkSession.sparkContext.broadcast(clustered)

    def count(batches):
        words = shared.value
        for _, tokens in token_streams(batches, bytes.lower):
            at = _find(words, np.concatenate([[END], tokens]).astype(np.uint64))
            pairs, n = np.unique(at[:-1] * (len(words) + 1) + at[1:], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array((pairs // (len(words) + 1)).astype(np.int32)),
                                              pa.array((pairs % (len(words) + 1)).astype(np.int32)), pa.array(n)], ["a", "b", "n"])
    return texts.mapInArrow(count, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def better_classes(own: np.ndarray, after: np.ndarray, before: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The best class for each word, given all others'.

    ``after`` and ``before`` count the classes after and before each word (one row
    a word), ``own`` are the words' present classes, and ``table`` counts which class
    follows which.  A word's own tokens are taken out of its present class first.
    """
    n = after.sum(axis=1)
    out, into = table.sum(axis=1), table.sum(axis=0)
    gain = (after @ np.log(table + 0.5).T + before @ np.log(table + 0.5) - n[:, None] * (np.log(out + 1) + np.log(into + 1)))
    rest_after, rest_before = np.maximum(table[own] - after, 0), np.maximum(table[:, own].T - before, 0)
    gain[np.arange(len(own)), own] = ((after * np.log(rest_after + 0.5)).sum(axis=1) + (before * np.log(rest_before + 0.5)).sum(axis=1)
                                      - n * (np.log(np.maximum(out[own] - n, 0) + 1) + np.log(np.maximum(into[own] - n, 0) + 1)))
    return gain[:, :CLASSES].argmax(axis=1)


def exchange_classes(pairs: DataFrame, counts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """(class of each clustered word, how often one class follows another).

    Classes ``CLASSES`` and ``CLASSES + 1`` are the end of a text, at place ``end``,
    and all words that are not clustered.  Words start in turn by falling frequency.
    """
    spark = pairs.sparkSession
    classes = np.empty(len(counts) + 1, np.int64)
    classes[np.argsort(-counts, kind="stable")] = np.arange(len(counts)) % CLASSES
    classes[end], classes[-1] = CLASSES, CLASSES + 1
    size = CLASSES + 2
    table = np.zeros((size, size))
    for turn in range(ROUNDS + 1):
        place = F.broadcast(spark.createDataFrame(pa.table({"word": np.arange(len(classes), dtype=np.int32), "class": classes.astype(np.int32)})))
        a, b = (place.select(F.col("word").alias(x), F.col("class").alias(f"{x}_class")) for x in "ab")
        both = pairs.join(a, "a").join(b, "b")
        if turn == ROUNDS:
            table = _table(both.groupBy(F.col("a_class").alias("class"), F.col("b_class").alias("other")).agg(F.sum("n").alias("n")), size)
            break
        near = stored(both.select(F.col("a").alias("word"), F.col("a_class").alias("class"), F.col("b_class").alias("other"), F.lit(0).alias("side"), "n")
                      .unionByName(both.select(F.col("b").alias("word"), F.col("b_class").alias("class"), F.col("a_class").alias("other"), F.lit(1).alias("side"), "n"))
                      .groupBy("word", "class", "side", "other").agg(F.sum("n").alias("n")), "word-neighbours")
        table = _table(near.filter("side = 0").groupBy("class", "other").agg(F.sum("n").alias("n")), size)

        def move(rows: pa.Table) -> pa.Table:
            words, first, at = np.unique(rows["word"].to_numpy(), return_index=True, return_inverse=True)
            sides = np.zeros((2, len(words), size))
            np.add.at(sides, (rows["side"].to_numpy(), at, rows["other"].to_numpy()), rows["n"].to_numpy())
            best = better_classes(rows["class"].to_numpy()[first], sides[0], sides[1], table)
            return pa.table({"word": words.astype(np.int32), "class": best.astype(np.int32)})
        moving = near.filter((F.col("word") + turn) % 2 == 0).filter(F.col("class") < CLASSES)
        moved = moving.groupBy(F.floor(F.col("word") / 2048)).applyInArrow(move, "word int, class int").toArrow()
        classes[moved["word"].to_numpy()] = moved["class"].to_numpy()
    return classes[:-1], table


def _table(rows: DataFrame, size: int) -> np.ndarray:
    table = np.zeros((size, size))
    for r in rows.collect():
        table[r["class"], r["other"]] = r["n"]
    return table


def _transitions(table: np.ndarray, rare_types: int) -> np.ndarray:
    """log10 of each class's probability after each class.

    Every rare word, and one unknown word, counts once more than it was seen.
    """
    table = table.copy()
    seen = table[:, -1].sum()
    table[:, -1] *= 1 + (rare_types + 1) / max(seen, 1)
    own = table.sum(axis=0) + 1e-3
    own[-1] = max(own[-1], rare_types + 1)
    return np.log10((table + PRIOR * own / own.sum()) / (table.sum(axis=1, keepdims=True) + PRIOR))


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a model of the ``training`` texts.

    Returns ``id_col``, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (log10 probability by word frequencies alone,
    each counted once more than seen), score (that of the class model) and
    perplexity.  A missing text is an empty one; a missing training text too.
    Without training texts all words are unknown.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = training.select(F.col(text_col).alias("text"))
    counts = stored(texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    types, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    known = counts.filter((F.col("n") >= total * KNOWN_SHARE) | (F.col("word") == int(END))).toArrow()
    words, n = known["word"].to_numpy().view(np.uint64), known["n"].to_numpy()
    words, n = words[order := np.argsort(words)], n[order]
    often = (n >= total * CLUSTERED_SHARE) | (words == END)
    clustered, frequency = words[often], n[often]
    classes, table = np.empty(0, np.int64), np.zeros((CLASSES + 2, CLASSES + 2))
    if total:
        pairs = stored(word_pairs(texts, clustered), "word-pairs")
        classes, table = exchange_classes(pairs, frequency, int(np.searchsorted(clustered, END)))
    rare_types, rare_tokens = types - len(clustered), total - int(frequency.sum())
    step = _transitions(table, rare_types)
    # For each known word: its class, and the log10 of its share in that class.
    kind = np.full(len(words) + 1, CLASSES + 1)
    kind[:-1][often] = classes
    share = np.concatenate([np.log10(n + 1), [0]]) - np.log10(rare_tokens + rare_types + 1)
    share[:-1][often] = np.log10(frequency / np.bincount(classes, frequency, CLASSES + 2)[classes])
    model = spark.sparkContext.broadcast((words, np.concatenate([np.log10(n + 1), [0]]), kind, share, step))

    def measure(batches):
        words, logs, kind, share, step = model.value
        row = TaskContext.get().partitionId() << 33
        for part, tokens in token_streams(batches, bytes.lower):
            at = _find(words, tokens)
            ends = np.flatnonzero(tokens == END)
            starts = np.concatenate([[0], ends[:-1] + 1])
            now = kind[at]
            before = np.concatenate([[CLASSES], now[:-1]])
            # An end closes a text, so the token before a text's first one is always an end.
            sums = [np.add.reduceat(x, starts).astype(float) for x in (np.ones(len(at)), at < len(words), logs[at], step[before, now] + share[at])]
            keys = row + np.arange(len(ends))
            row += len(ends)
            open_ = np.flatnonzero(at == len(words))
            if len(words) == 0 or words[0] != END:  # nothing was learned: an end needs no search
                open_ = open_[tokens[open_] != END]
            yield _rows(part.column(0), keys, keys, np.zeros(len(keys), np.int32), np.stack(sums, axis=1))
            owner = keys[np.searchsorted(ends, open_)]
            for i in range(0, len(open_), 2 ** 18):
                yield _rows(None, owner[i:i + 2 ** 18], tokens[open_[i:i + 2 ** 18]].view(np.int64), np.ones(len(owner[i:i + 2 ** 18]), np.int32), None, part.schema.field(0).type)

    id_field = T.StructField("id", docs.schema[id_col].dataType)
    schema = T.StructType([id_field, T.StructField("row", T.LongType()), T.StructField("word", T.LongType()),
                           T.StructField("open", T.IntegerType()), T.StructField("sums", T.ArrayType(T.DoubleType()))])
    tokens = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(measure, schema)
    # Words that not every worker knows are rare, so no word's tokens are many.
    others = counts.filter((F.col("n") < total * KNOWN_SHARE) & (F.col("word") != int(END)))
    seen = F.when(F.col("open") == 1, F.col("n"))
    rows = tokens.join(others, "word", "left").groupBy("row").agg(
        F.max("id").alias("id"), F.max("sums").alias("sums"), F.count(seen).alias("found"),
        F.coalesce(F.sum(F.log10(seen + 1)), F.lit(0.0)).alias("logs"))
    n_tokens, score = F.col("sums")[0], F.col("sums")[3] + F.col("logs")
    return rows.select(
        F.col("id").alias(id_col), n_tokens.cast("long").alias("n_tokens"), (F.col("sums")[1] + F.col("found")).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("sums")[2] + F.col("logs") - n_tokens * float(np.log10(total + types + 1))).alias("base_score"),
        score.alias("score"), F.pow(F.lit(10.0), -score / n_tokens).alias("perplexity"))


def _rows(ids, keys, words, open_, sums, id_type=None) -> pa.RecordBatch:
    n = len(keys)
    values = pa.nulls(n, pa.list_(pa.float64())) if sums is None else pa.ListArray.from_arrays(
        pa.array(np.arange(n + 1, dtype=np.int32) * sums.shape[1]), pa.array(sums.ravel()))
    return pa.RecordBatch.from_arrays([pa.nulls(n, id_type) if ids is None else ids, pa.array(keys), pa.array(words), pa.array(open_), values],
                                      ["id", "row", "word", "open", "sums"])


def run_text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents; a seventh of them is never learned from."""
    docs = read_documents(spark, root)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return score_texts(docs, docs.filter(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")
