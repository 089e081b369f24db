"""Language identification with interpolated Kneser-Ney character models.

Runs of ``ORDER`` letters are counted over all training texts.  From all the counts,
each language gets a model whose lower orders hold how many different letters
come before a run, not how often it occurs.  The models are one table, which
grows with the training texts and never leaves the executors: texts are dealt
into blocks, and each block is joined with the entries of its own runs.  A text
gets the language with the lowest cross-entropy per letter;
how far the others are behind gives a score, calibrated on all training texts, and
a text that no model explains as well as its own training texts is rejected.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelspark.llm.common import prepare_workers, read_documents, row_key
from parcelspark.session import stored

ORDER = 4
#: Bytes of text that share one copy of their runs' entries, on average.
BLOCK_BYTES = 2 ** 24
#: Texts of a block that are measured at a time, which bounds a worker's memory.
SLICE_TEXTS = 250
#: Runs that a worker sorts and counts at a time, which bounds its memory.
COUNTED_RUNS = 2 ** 22
#: Share of the training texts of a language that may be rejected.
REJECTED_SHARE = 0.01
#: Candidates for how sharply the score falls with each bit.
SHARPNESS = [2.0 ** i for i in range(-2, 6)]
UNKNOWN = "und"
_DISCOUNT = 0.75
_LETTER_BITS = 16


@cache
def _letter_table() -> np.ndarray:
    """Code point -> the last 16 bits of letters, a space for anything else."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.int32)
    packed = (codes & (2 ** _LETTER_BITS - 1)).astype(np.uint16)
    packed[packed == 32] = 33  # a letter never becomes a space
    packed[~np.fromiter((chr(c).isalpha() for c in codes), bool, len(codes))] = 32
    return packed


def letter_runs(text: str) -> np.ndarray:
    """All runs of ``ORDER`` characters, packed, with non-letters as one space.

    Letters are folded to lower case; those beyond the 16-bit range share codes.
    """
    codes = np.frombuffer(f"  {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    letters = _letter_table()[codes].astype(np.uint64)
    letters = letters[(letters != 32) | np.concatenate([[True], letters[:-1] != 32])]
    letters = np.concatenate([np.full(ORDER - 2, 32, np.uint64), letters])
    n = len(letters) - ORDER + 1
    runs = letters[:n].copy()
    for i in range(1, ORDER):
        runs <<= np.uint64(_LETTER_BITS)
        runs |= letters[i:i + n]
    return runs


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of letter runs by language, summed up for ``COUNTED_RUNS`` or a little more at a time."""
    groups: dict[str, list[np.ndarray]] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        while groups:
            lang, runs = groups.popitem()
            found, n = np.unique(np.concatenate(runs), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(n, pa.int64())],
                ["lang", "run", "n"])

    held = 0
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            runs = letter_runs(text.as_py())
            groups.setdefault(lang.as_py(), []).append(runs)
            held += len(runs)
            if held >= COUNTED_RUNS:
                yield from counted()
                held = 0
    yield from counted()


def _model_table(counts: DataFrame) -> DataFrame:
    """The models' entries: one for each language and run of 0 to ``ORDER`` letters.

    ``n`` counts the run: how often it occurs, or for less than ``ORDER`` letters,
    how many different letters come before it.  ``total`` and ``kinds`` are the sum
    and the number of the counts of the runs that are one letter longer.
    """
    parts = []
    for size in range(ORDER, 0, -1):
        parts.append(counts.select(F.lit(size).alias("size"), "run", "lang", "n", F.lit(0).alias("total"), F.lit(0).alias("kinds")))
        parts.append(counts.groupBy("lang", F.shiftrightunsigned("run", _LETTER_BITS).alias("run"))
                     .agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
                     .select(F.lit(size - 1).alias("size"), "run", "lang", F.lit(0).alias("n"), "total", "kinds"))
        if size > 1:
            shorter = F.col("run").bitwiseAND(F.lit(2 ** (_LETTER_BITS * (size - 1)) - 1))
            counts = stored(counts.groupBy("lang", shorter.alias("run")).agg(F.count("*").alias("n")), "language-runs")
    return reduce(DataFrame.unionByName, parts).groupBy("size", "run", "lang").agg(
        *(F.sum(c).alias(c) for c in ("n", "total", "kinds")))


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """``values`` at the ``wanted`` keys of a sorted array, 0 where missing."""
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.searchsorted(keys, wanted)
    at[at == len(keys)] = 0
    return np.where(keys[at] == wanted, values[at], 0.0)


class KneserNey:
    """One language's interpolated model, as far as its entries are given."""

    def __init__(self, size: np.ndarray, run: np.ndarray, n: np.ndarray, total: np.ndarray, kinds: np.ndarray):
        self.tables = []
        for length in range(ORDER + 1):
            own = np.flatnonzero(size == length)
            own = own[np.argsort(run[own])]
            self.tables.append((run[own], n[own], total[own], kinds[own]))

    def probability(self, runs: np.ndarray) -> np.ndarray:
        """Probability of the last letter of each run after the ones before it."""
        result = np.full(len(runs), 1 / (self.tables[0][3][0] + 1))
        for length in range(1, ORDER + 1):
            own = runs & np.uint64(2 ** (_LETTER_BITS * length) - 1)
            context = own >> np.uint64(_LETTER_BITS)
            keys, _, totals, kinds = self.tables[length - 1]
            total = _lookup(keys, totals, context)
            seen = np.maximum(_lookup(*self.tables[length][:2], own) - _DISCOUNT, 0)
            rest = _DISCOUNT * _lookup(keys, kinds, context) * result
            result = np.where(total > 0, (seen + rest) / np.maximum(total, 1), result)
        return result


def _wanted(block: pa.Table) -> pa.Table:
    """The entries that measuring the texts of a block needs."""
    runs = np.unique(np.concatenate([np.unique(np.concatenate([letter_runs(t.as_py()) for t in part["text"]]))
                                     for part in block.to_batches(SLICE_TEXTS)]))
    found = {0: np.zeros(1, np.uint64), ORDER: runs}
    for size in range(1, ORDER):
        mask = np.uint64(2 ** (_LETTER_BITS * size) - 1)
        found[size] = np.unique(np.concatenate([runs & mask, runs >> np.uint64(_LETTER_BITS) & mask]))
    sizes = np.repeat(np.array(list(found), np.int32), [len(r) for r in found.values()])
    return pa.table({"block": pa.repeat(block["block"][0], len(sizes)), "size": sizes,
                     "run": np.concatenate(list(found.values())).view(np.int64)})


def _models(entries: pa.Table, languages: list[str]) -> list[KneserNey]:
    lang = pc.index_in(entries["lang"], pa.array(languages, entries["lang"].type)).to_numpy()
    order = np.argsort(lang, kind="stable")
    columns = [entries[c].to_numpy()[order] for c in ("size", "run", "n", "total", "kinds")]
    columns[1] = columns[1].view(np.uint64)
    ends = np.searchsorted(lang[order], np.arange(len(languages) + 1))
    return [KneserNey(*(c[a:b] for c in columns)) for a, b in zip(ends, ends[1:])]


def cross_entropies(texts: DataFrame, models: DataFrame, languages: list[str]) -> DataFrame:
    """Rows (key, bits) for rows (key, text): bits for each letter by language.

    ``bits`` is null for a text without any letter.
    """
    texts = texts.select("key", F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = texts.withColumn("block", F.pmod(row_key("key"), F.lit(size // BLOCK_BYTES + 1)))
    wanted = blocks.groupBy("block").applyInArrow(_wanted, "block long, size int, run long")
    entries = wanted.join(models, ["size", "run"]).select("block", "size", "run", "lang", "n", "total", "kinds")

    def measure(block: pa.Table, entries: pa.Table) -> pa.Table:
        known, bits = _models(entries, languages), []
        for part in block.to_batches(SLICE_TEXTS):
            found = [np.unique(letter_runs(t.as_py()), return_counts=True) for t in part["text"]]
            runs = np.unique(np.concatenate([r for r, _ in found]))
            costs = np.stack([-np.log2(m.probability(runs)) for m in known], axis=1)
            bits += [n @ costs[np.searchsorted(runs, r)] / n.sum() if len(r) else None for r, n in found]
        return pa.table({"key": block["key"], "bits": pa.array(bits, pa.list_(pa.float64()))})

    schema = T.StructType([texts.schema["key"], T.StructField("bits", T.ArrayType(T.DoubleType()))])
    return blocks.groupBy("block").cogroup(entries.groupBy("block")).applyInArrow(measure, schema)


def _share(bits: Column, own: Column, sharpness: float) -> Column:
    """Share of the language with ``own`` bits among all languages' weights."""
    return 1 / F.aggregate(bits, F.lit(0.0), lambda total, b: total + F.pow(F.lit(2.0), (own - b) * sharpness))


def calibrate(measured: DataFrame, languages: list[str]) -> tuple[float, list[float]]:
    """How sharply the score falls, and each language's limit of rejection.

    ``measured`` holds the true ``lang`` of all training texts and their ``bits``.
    """
    known = measured.filter("bits IS NOT NULL").withColumn(
        "own", F.element_at("bits", F.array_position(F.array(*map(F.lit, languages)), F.col("lang")).cast("int")))
    losses = [F.sum(-F.log(F.greatest(_share(F.col("bits"), F.col("own"), s), F.lit(1e-9)))) for s in SHARPNESS]
    # Rounded bits take few values, whose counts are all that the percentile keeps.
    rows = known.groupBy("lang").agg(F.percentile(F.round("own", 3), F.lit(1 - REJECTED_SHARE)).alias("most"),
                                     F.array(*losses).alias("losses")).collect()
    limits = {r["lang"]: r["most"] + 0.5 for r in rows}
    sharpness = SHARPNESS[int(np.sum([r["losses"] for r in rows], axis=0).argmin())] if rows else 1.0
    return sharpness, [limits.get(lang, float("inf")) for lang in languages]


def identify_languages(docs: DataFrame, training: DataFrame | Column, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """Predict the language of every text from models of the ``training`` rows.

    ``training`` is a table of its own, or a condition that selects rows of ``docs``,
    whose texts are then measured only once.  Training rows without text or language
    are left out.  A text that is missing or has no letter gets ``und``, as do all
    texts when nothing could be learned.
    """
    prepare_workers(docs.sparkSession)
    usable = F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()
    known = (docs.filter(training) if isinstance(training, Column) else training).filter(usable).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    counts = known.mapInArrow(_count, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    models = stored(_model_table(stored(counts, "language-runs")), "language-models")
    languages = sorted(r["lang"] for r in models.filter("size = 0").select("lang").collect())
    if not languages:
        return docs.select(id_col, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))

    def keyed(rows: DataFrame, row_id: Column, lang: Column, asked: bool) -> DataFrame:
        return rows.select(F.struct(row_id.alias("id"), lang.cast("string").alias("lang"), F.lit(asked).alias("asked")).alias("key"),
                           F.col(text_col).alias("text"))
    if isinstance(training, Column):
        texts = keyed(docs, F.col(id_col), F.when(training & usable, F.col(lang_col)), True)
    else:
        no_id = F.lit(None).cast(docs.schema[id_col].dataType)
        texts = keyed(docs, F.col(id_col), F.lit(None), True).union(keyed(training.filter(usable), no_id, F.col(lang_col), False))
    measured = stored(cross_entropies(texts, models, languages), "language-bits").select("key.*", "bits")
    sharpness, limits = calibrate(measured.filter("lang IS NOT NULL"), languages)

    bits, least, lettered = F.col("bits"), F.array_min("bits"), F.col("bits").isNotNull()
    best = F.array_position(bits, least).cast("int")
    return measured.filter("asked").select(
        F.col("id").alias(id_col),
        F.when(lettered, F.element_at(F.array(*map(F.lit, languages)), best)).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(lettered, _share(bits, least, sharpness)).otherwise(0.0).alias("score"),
        F.when(lettered, least > F.element_at(F.array(*map(F.lit, limits)), best)).otherwise(True).alias("rejected"))


def run_language_identification(spark: SparkSession, root: str) -> DataFrame:
    """Predict all documents' languages; a quarter of them is never learned from."""
    docs = read_documents(spark, root)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = identify_languages(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
