"""Joins that stay balanced when one key holds a large share of the rows.

Adaptive execution splits a skewed partition only on the side it may
replicate against; in a left outer join a hot key on the *right* side (one
parcel number with a tenth of the counter book) would still land in one
task.  :func:`salted_left_join` finds hot right-side keys with a cheap
grouped count, spreads their rows over ``salts`` buckets, and joins them
with an inner join against left rows replicated once per bucket.  Keys
that are not hot take the ordinary left join, so results are exactly those
of ``left.join(right, key, "left")``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspark.session import stored

# A key is hot when it holds more rows than this share of the right side...
HOT_SHARE = 0.01
# ...and at least this many rows.
HOT_MIN_ROWS = 100_000
# Buckets a hot key's rows are spread over.
DEFAULT_SALTS = 64
# Fewer than so many keys can each hold more than one in so many rows.
MOST_HOT_KEYS = 1000


def join_group_totals(rows: DataFrame, key: str, totals: dict[str, Column],
                      min_rows: int = 1) -> DataFrame:
    """Add aggregates over all rows of the same ``key`` to every row.

    Only keys with ``min_rows`` rows or more stay.  The aggregates are reduced
    within each task before they are shuffled.  Keys holding more than one in
    ``MOST_HOT_KEYS`` rows, of which there are fewer than that, get their
    totals from a broadcast, so their rows never meet in one task; the rows of
    all other keys are joined.  ``rows`` is read three times and should be a
    stored table.  Rows without a key are left out.
    """
    per_key = stored(rows.filter(F.col(key).isNotNull()).groupBy(key)
                     .agg(F.count(F.lit(1)).alias("_rows"), *(v.alias(k) for k, v in totals.items()))
                     .filter(F.col("_rows") >= min_rows), "group-totals")
    most = rows.count() / MOST_HOT_KEYS
    hot = F.broadcast(per_key.filter(F.col("_rows") > most).drop("_rows"))
    others = rows.join(hot.select(key), key, "left_anti")
    return rows.join(hot, key).unionByName(
        others.join(per_key.filter(F.col("_rows") <= most).drop("_rows"), key))


def hot_keys(right: DataFrame, key: str, share: float = HOT_SHARE,
             min_rows: int = HOT_MIN_ROWS) -> DataFrame:
    """Keys of ``right`` whose row count exceeds both thresholds.

    At most ``1 / share`` keys can qualify, so the result is small by
    construction and safe to broadcast.
    """
    counts = right.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = right.select(key).count()
    limit = max(total * share, min_rows)
    return counts.filter(F.col("_n") >= F.lit(limit)).select(key)


def salted_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                     salts: int = DEFAULT_SALTS, share: float = HOT_SHARE,
                     min_rows: int = HOT_MIN_ROWS) -> DataFrame:
    """``left LEFT JOIN right ON left_key = right_key`` with hot keys salted.

    Column names of the two sides must not collide.
    """
    hot = F.broadcast(hot_keys(right, right_key, share, min_rows).withColumn("_hot", F.lit(True)))
    r = right.join(hot, right_key, "left")
    l = left.join(hot.withColumnRenamed(right_key, left_key), left_key, "left")
    r_hot = r.filter(F.col("_hot").isNotNull()).withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in right.columns]), F.lit(salts))).drop("_hot")
    r_cold = r.filter(F.col("_hot").isNull()).drop("_hot")
    l_hot = l.filter(F.col("_hot").isNotNull()).drop("_hot").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    l_cold = l.filter(F.col("_hot").isNull()).drop("_hot")
    cold = l_cold.join(r_cold, l_cold[left_key] == r_cold[right_key], "left")
    warm = (l_hot.join(r_hot, (l_hot[left_key] == r_hot[right_key]) & (l_hot["_salt"] == r_hot["_salt"]))
            .drop("_salt"))
    return cold.unionByName(warm)
