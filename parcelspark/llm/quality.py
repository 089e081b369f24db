"""Document quality by hierarchical empirical Bayes.

A classifier gives each document a probability of being good, from its form
alone.  Hosts, and paths within them, get posteriors from the documents they
hold: the mean probability, shrunk toward that of the level above by as much as
the spread between sites warrants.  A site with few documents thus says little.
A document's quality joins its own evidence with how far its path's posterior
departs from the global mean.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.llm.common import prepare_workers, read_documents, whole_row
from parcelspark.llm.text_hashes import word_hashes
from parcelspark.session import stored
from parcelspark.sources.tables import read_table

#: The classifier is fitted on so many labelled documents at most, those with
#: the lowest id hashes.
TRAINING_TEXTS = 8000
#: Documents below this quality are rejected.
THRESHOLD = 0.5
#: Fewest and most documents that a prior may count as.
PRIOR_WEIGHT = (2.0, 1e6)


def _byte_classes() -> np.ndarray:
    """Lower case, upper case, digit, space, line end, and groups of signs."""
    classes = np.zeros(256, np.int64)
    for number, members in enumerate(("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".?", "!", ",;:", "'\"()-", "|", "*#$%&@^~_=+<>\\/[]{}`"), 1):
        classes[list(members.encode())] = number
    return classes


_CLASSES = _byte_classes()
_N = int(_CLASSES.max()) + 1
FEATURES = _N * _N + 3


def features(text: str) -> np.ndarray:
    """How often kinds of characters follow each other, and words repeat."""
    data = text.encode()
    kinds = _CLASSES[np.frombuffer(data, np.uint8)]
    pairs = np.bincount(kinds[:-1] * _N + kinds[1:], minlength=_N * _N)
    words = word_hashes(data)
    n = max(len(words), 1)
    repeats = float((words[1:] == words[:-1]).sum()) / n
    distinct = len(np.unique(words)) / n ** 0.8
    return np.concatenate([np.sqrt(pairs / max(len(kinds), 1)), [repeats, distinct, np.log1p(len(words))]])


class LogisticModel:
    """Ridge logistic regression by Newton steps on standardized features."""

    def __init__(self, x: np.ndarray, y: np.ndarray, ridge: float = 1.0):
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-3
        z = np.column_stack([(x - self.mean) / self.scale, np.ones(len(x))])
        self.weights = np.zeros(z.shape[1])
        penalty = np.full(z.shape[1], ridge)
        penalty[-1] = 1e-6
        for _ in range(12):
            p = _sigmoid(z @ self.weights)
            slope = z.T @ (p - y) + penalty * self.weights
            curve = (z * (p * (1 - p))[:, None]).T @ z + np.diag(penalty)
            self.weights -= np.linalg.solve(curve, slope)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid((x - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LogisticModel | None:
    """Fit on documents whose label ``quality`` is 0 or 1; None without both."""
    prepare_workers(docs.sparkSession)
    chosen = (labels.filter(F.col("quality").isin(0, 1) & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("_id")).agg(F.min("quality").alias("_quality"))
              .orderBy(F.xxhash64("_id"), "_id").limit(TRAINING_TEXTS))

    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([features(t).astype("<f4").tobytes() for t in texts], dtype=object)

    rows = (docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("_text"))
            .join(F.broadcast(chosen), "_id").select("_quality", F.pandas_udf(measure, "binary")("_text").alias("_x"))
            .limit(2 * TRAINING_TEXTS).collect())
    y = np.array([r["_quality"] for r in rows], float)
    if len(set(y)) < 2:
        return None
    return LogisticModel(np.stack([np.frombuffer(r["_x"], "<f4") for r in rows]).astype(float), y)


def document_evidence(spark: SparkSession, model: LogisticModel | None, text: Column) -> Column:
    """The classifier's probability that a text is good (without one: 0.5)."""
    if model is None:
        return F.lit(0.5)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.stack([features(t) for t in texts]) if len(texts) else np.empty((0, FEATURES))
            yield pd.Series(shared.value.probability(x))

    return F.pandas_udf(score, "double")(F.coalesce(text, F.lit("")))


def _shrunk(total: Column, n: Column, prior: Column, weight: float) -> Column:
    return (total + weight * prior) / (n + weight)


def _prior_weight(sites: DataFrame, mean: Column) -> float:
    """How many documents the level above counts as, from the spread of sites."""
    rate, inner = F.col("good") / F.col("n"), mean * (1 - mean)
    found = sites.agg(F.sum(F.col("n") * (rate - mean) ** 2).alias("between"), F.sum(inner).alias("chance"),
                      F.sum(F.col("n") * inner).alias("whole")).first()
    if not found["whole"]:
        return PRIOR_WEIGHT[0]
    spread = max((found["between"] - found["chance"]) / found["whole"], 1e-9)  # beyond what chance explains
    return float(np.clip(1 / spread - 1, *PRIOR_WEIGHT))


def site_posteriors(scored: DataFrame) -> DataFrame:
    """(host, path, site, mean): the posterior of every path and the global mean.

    ``scored`` has host, path and probability ``p``.
    """
    paths = stored(scored.groupBy("host", "path").agg(F.count("p").alias("n"), F.sum("p").alias("good")), "paths")
    total = paths.agg(F.sum("good") / F.sum("n")).first()[0]
    mean = F.lit(min(max(total if total is not None else 0.5, 1e-4), 1 - 1e-4))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    hosts = stored(hosts.select("host", _shrunk(F.col("good"), F.col("n"), mean, _prior_weight(hosts, mean)).alias("host_mean")), "hosts")
    both = paths.join(hosts, "host")
    weight = _prior_weight(both, F.col("host_mean"))
    return stored(both.select("host", "path", _shrunk(F.col("good"), F.col("n"), F.col("host_mean"), weight).alias("site"),
                              mean.alias("mean")), "sites")


def _logit(p: Column) -> Column:
    bounded = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(bounded / (1 - bounded))


def with_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 host_col: str = "source", path_col: str = "lang") -> DataFrame:
    """Add ``quality`` (0 to 1) and its parts to every row of ``docs``.

    ``path_col`` names the part of a host that a document belongs to.  Missing
    hosts or paths form a site of their own, a missing text counts as empty.
    Without labels of both kinds every document has the same evidence.
    Existing columns named quality, evidence or site_quality are replaced.
    """
    others = docs.drop("quality", "evidence", "site_quality")
    evidence = document_evidence(docs.sparkSession, train(docs, labels, id_col, text_col), F.col(text_col))
    host, path = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (host_col, path_col))
    sites = site_posteriors(docs.select(host.alias("host"), path.alias("path"), evidence.alias("p")))
    rows = docs.select(whole_row(others).alias("row"), host.alias("host"), path.alias("path"), evidence.alias("evidence"))
    odds = _logit(F.col("evidence")) + _logit(F.col("site")) - _logit(F.col("mean"))
    return rows.join(sites, ["host", "path"], "left").select(
        "row.*", "evidence", F.col("site").alias("site_quality"), (1 / (1 + F.exp(-odds))).alias("quality"))


def run_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rate all documents and tell which are good enough to train on."""
    rated = with_quality(read_documents(spark, root), read_table(spark, root, "labels"))
    return rated.select("doc_id", "quality", "evidence", "site_quality", (F.col("quality") >= THRESHOLD).alias("kept"))
