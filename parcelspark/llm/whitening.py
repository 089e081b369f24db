"""Embeddings whitened along their leading principal components.

The covariance is summed up over the distinct vectors in the workers; only its
entries, as many as the square of the dimension, reach the driver.  There the
spectrum is sliced: an LDL^T factorization of the covariance less a shift tells
how many eigenvalues lie above the shift.  Halving isolates each leading
eigenvalue, Rayleigh quotient iteration finds it, and the counts around it prove
which number it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelspark.llm.common import prepare_workers
from parcelspark.session import stored
from parcelspark.sources.tables import read_table

COMPONENTS = 4
#: Steps per unit to which entries are rounded down.
STEPS = 256
#: Vectors that are multiplied at a time.
ROWS = 4096
#: Eigenvalues closer than this share of the largest are taken for one repeated value.
CLOSE = 1e-12
_LARGEST_LONG = 2.0 ** 63


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``.

    By Sylvester's law of inertia they are the positive pivots of the LDL^T
    factorization of the shifted matrix.  Each step takes the largest diagonal entry
    as its pivot, or the two rows of the largest other entry if that is much larger;
    such a pair has one positive and one negative eigenvalue.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        sizes = np.abs(rest)
        diagonal = sizes.diagonal()
        k = int(diagonal.argmax())
        off = sizes - np.diag(diagonal)
        i, j = np.unravel_index(off.argmax(), off.shape)
        if not sizes.any():
            break
        if diagonal[k] >= 0.64 * off[i, j]:
            pivot = [k]
            above += int(rest[k, k] > 0)
        else:
            pivot = [i, j]
            above += 1
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
        rest = (rest + rest.T) / 2
    return above


def _refine(matrix: np.ndarray, value: float, found: list[np.ndarray], seed: int) -> tuple[float, np.ndarray]:
    """The eigenpair nearest to ``value`` that is orthogonal to the vectors in ``found``."""
    eye, size = np.eye(len(matrix)), max(abs(matrix).max(), 1e-300)

    def step(shift: float, vector: np.ndarray) -> np.ndarray:
        try:
            vector = np.linalg.solve(matrix - shift * eye, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (shift + 1e-15 * size) * eye, vector)
        for _ in range(2):
            for other in found:
                vector = vector - other * (other @ vector)
            vector = vector / np.linalg.norm(vector)
        return vector

    vector = step(value, step(value, step(value, np.random.default_rng(seed).normal(size=len(matrix)))))
    best = (np.inf, value, vector)
    for _ in range(12):
        quotient = vector @ matrix @ vector
        error = np.linalg.norm(matrix @ vector - quotient * vector)
        if error >= best[0]:
            break
        best = (error, quotient, vector)
        if error <= 1e-16 * size:
            break
        vector = step(quotient, vector)
    return best[1:]


def leading_components(covariance: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as rows) of the largest eigenvalues, in falling order.

    Eigenvalues that are 0 within rounding are left out.  Repeated eigenvalues get
    orthogonal vectors.
    """
    radius = float(np.abs(covariance).sum(axis=1).max(initial=0))
    values, vectors = [], []
    floor = CLOSE * radius
    for number in range(1, min(most, count_above(covariance, floor) if radius else 0) + 1):
        low, high = floor, radius * (1 + 1e-9)
        above_low, above_high = count_above(covariance, low), 0
        while True:
            # Alone between the two shifts, or not to be told apart from its neighbours.
            alone = above_low == number and above_high == number - 1
            if alone or high - low <= CLOSE * radius:
                value, vector = _refine(covariance, (low + high) / 2, vectors, number)
                margin = CLOSE * radius
                certain = count_above(covariance, value + margin) < number <= count_above(covariance, value - margin)
                if certain or high - low <= CLOSE * radius:
                    break
            middle = (low + high) / 2
            n = count_above(covariance, middle)
            if n >= number:
                low, above_low = middle, n
            else:
                high, above_high = middle, n
        values.append(value)
        vectors.append(vector)
    return np.array(values), np.array(vectors).reshape(len(vectors), len(covariance))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The vectors in the last column, as matrices of bounded height."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            column = batch.column(batch.num_columns - 1).slice(start, ROWS)
            yield column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, width: int, multiply) -> np.ndarray:
    """The sum of ``multiply(matrix)``, a square of ``width``, over all vectors; each task sends one row for each of its rows."""
    def add(batches):
        total = np.zeros((width, width))
        for matrix in _matrices(batches):
            total += multiply(matrix)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width, dtype=np.int32)), pa.array(list(total), pa.list_(pa.float64()))], ["i", "line"])
    lines = vectors.mapInArrow(add, "i int, line array<double>")
    cells = lines.select("i", F.posexplode("line").alias("j", "v")).groupBy("i", "j").agg(F.sum("v").alias("v")).toArrow()
    result = np.zeros((width, width))
    result[cells["i"].to_numpy(), cells["j"].to_numpy()] = cells["v"].to_numpy()
    return result


def whiten(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", most: int = COMPONENTS) -> DataFrame:
    """One row for each vector and leading component.

    Vectors that are missing, empty or hold a missing or infinite entry are left
    out.  Entries are rounded down to 1 / ``STEPS``.  Repeated vectors count once in
    the fit, but every row is returned.  Columns: ``id_col``, component (from 1),
    n (distinct vectors), deviation (sum over dimensions of (n x - S)^2, with S the
    sums of the distinct vectors; NULL beyond 64 bits), whitened, explained (share of
    the variance) and identity_error (of the whitened vectors' covariance).  Vectors of
    several lengths are an error.  Without any variance there are no components and
    no rows.
    """
    spark = embeddings.sparkSession
    prepare_workers(spark)
    finite = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rounded = F.transform(vector_col, lambda c: F.floor(c.cast("double") * STEPS))
    rows = embeddings.filter(F.coalesce(finite, F.lit(False)) & (F.size(vector_col) > 0)).select(F.col(id_col).alias("id"), rounded.alias("x"))
    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    sums = fit.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("s"), F.count("*").alias("n")).orderBy("i").collect()
    if len({r["n"] for r in sums}) > 1:
        raise ValueError("the vectors have several lengths")
    n, total = (sums[0]["n"] if sums else 0), np.array([r["s"] for r in sums], np.int64)
    width = len(total)

    def centred(matrix):
        return (n * matrix - total) / n
    covariance = _summed(fit, width, lambda m: centred(m).T @ centred(m)) / n if n else np.zeros((0, 0))
    values, vectors = leading_components((covariance + covariance.T) / 2, most)
    scaled = (vectors / np.sqrt(values)[:, None]).T
    found = len(values)
    error = float(np.abs(_summed(fit, found, lambda m: (w := centred(m) @ scaled).T @ w) / n - np.eye(found)).max()) if found else 0.0
    shares = values / np.trace(covariance) if found else values

    def project(batches):
        for batch in batches:
            for start in range(0, batch.num_rows if found else 0, ROWS):
                part = batch.slice(start, ROWS)
                matrix = next(_matrices([part]))
                off = n * matrix - total
                # Exact as long as the sum fits; a sum in doubles tells whether it does.
                deviation = pa.array((off * off).sum(axis=1), mask=(off.astype(float) ** 2).sum(axis=1) >= _LARGEST_LONG)
                each = np.repeat(np.arange(len(matrix)), found)
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(matrix))),
                    pa.array(np.full(len(each), n)), deviation.take(pa.array(each)), pa.array((centred(matrix) @ scaled).ravel()),
                    pa.array(np.tile(shares, len(matrix))), pa.array(np.full(len(each), error))],
                    [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    schema = T.StructType([T.StructField(id_col, embeddings.schema[id_col].dataType), T.StructField("component", T.IntegerType()),
                           T.StructField("n", T.LongType()), T.StructField("deviation", T.LongType()), T.StructField("whitened", T.DoubleType()),
                           T.StructField("explained", T.DoubleType()), T.StructField("identity_error", T.DoubleType())])
    return rows.mapInArrow(project, schema)


def run_whitening(spark: SparkSession, root: str) -> DataFrame:
    """Whiten all embeddings along their four leading components."""
    return whiten(read_table(spark, root, "embeddings"))
