"""Property search: criteria filters, multi-key sorts, pages and field picks.

These re-express the hosted property service's search request (criteria,
sort, page, limit) as one Spark plan, so the filter reaches the Parquet scan
and a bounded page becomes a ``TakeOrderedAndProject`` top-k.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.session import cut_lineage

# The only criterion operator the service's search is used with.
SUPPORTED_OPERATORS = ("EQUALS",)

# The public inventory sort: ZIP code, then street address, both ascending.
PUBLIC_SORT = (("postalCode", "ASC"), ("propertyAddress1", "ASC"))

# Default page size of a search request.
DEFAULT_PAGE_LIMIT = 5000


def criterion(df: DataFrame, name: str, value, operator: str = "EQUALS") -> Column:
    """One criterion as a predicate: exact text equality; NULL never matches."""
    if operator.upper() not in SUPPORTED_OPERATORS:
        raise ValueError(f"unsupported criterion operator: {operator}")
    if name not in df.columns:
        raise ValueError(f"unknown criterion field: {name}")
    return F.col(name) == F.lit(value)


def filter_criteria(df: DataFrame, name: str, value, operator: str = "EQUALS") -> DataFrame:
    """Keep rows where field ``name`` equals ``value`` (a single criterion)."""
    return df.filter(criterion(df, name, value, operator))


def filter_all_criteria(df: DataFrame, criteria: Iterable) -> DataFrame:
    """Keep rows meeting every criterion; criteria are dicts with name, value
    and an optional operator, or (name, value) pairs.  Combined by AND."""
    preds = []
    for c in criteria:
        if isinstance(c, dict):
            preds.append(criterion(df, c["name"], c["value"], c.get("operator", "EQUALS")))
        else:
            preds.append(criterion(df, c[0], c[1]))
    if not preds:
        return df
    return df.filter(reduce(lambda a, b: a & b, preds))


def sort_columns(sort: Sequence, tie_breaker: str | None = "id") -> list[Column]:
    """Sort keys from (property, direction) pairs, NULLs last, plus a unique
    tie breaker so that pages are repeatable."""
    cols = []
    for prop, direction in sort:
        c = F.col(prop)
        cols.append(c.desc_nulls_last() if str(direction).upper() == "DESC" else c.asc_nulls_last())
    if tie_breaker:
        cols.append(F.col(tie_breaker).asc_nulls_last())
    return cols


def sort_by_spec(df: DataFrame, sort: Sequence = PUBLIC_SORT, tie_breaker: str | None = "id") -> DataFrame:
    """Multi-key sort from (property, direction) pairs."""
    return df.orderBy(*sort_columns(sort, tie_breaker))


def page_results(df: DataFrame, sort: Sequence = PUBLIC_SORT, page: int = 1,
                 limit: int | None = DEFAULT_PAGE_LIMIT, tie_breaker: str | None = "id",
                 position_col: str | None = "position") -> DataFrame:
    """One page of a sorted result with a 1-based ``position`` within it.

    A bounded page is a top-k (``TakeOrderedAndProject``): each partition keeps
    its best ``page * limit`` rows, so no full sort or single-partition shuffle
    of the whole input happens.  ``limit=None`` returns everything, ranked by
    :func:`with_global_position`.
    """
    keys = sort_columns(sort, tie_breaker)
    if limit is None:
        ranked = with_global_position(df, keys, position_col or "position")
        return ranked if position_col else ranked.drop("position")
    if page < 1 or limit < 1:
        raise ValueError("page and limit must be positive")
    top = df.orderBy(*keys).offset((page - 1) * limit).limit(limit)
    if position_col:
        # The window runs over at most `limit` rows already gathered by the top-k.
        top = top.withColumn(position_col, F.row_number().over(Window.orderBy(*keys)).cast("int"))
    return top


def with_global_position(df: DataFrame, keys: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based rank over the whole sorted frame without a single-task window.

    The frame is range-partitioned and sorted; each row's index inside its
    partition comes from ``monotonically_increasing_id`` (low 33 bits), and a
    tiny per-partition count table (one row per partition) gives each
    partition's offset.  The sorted, tagged rows are stored once (reliable
    checkpoint), so the counts and the rows come from the same copy however
    often the result is read.  ``keys`` must order rows uniquely.
    """
    mid = "_pos_mid"
    ordered = cut_lineage(df.orderBy(*keys).withColumn(mid, F.monotonically_increasing_id()))
    pid = F.shiftright(F.col(mid), 33)
    counts = (ordered.groupBy(pid.alias("_pos_pid")).agg(F.count(F.lit(1)).alias("_pos_n")))
    # One row per partition: a window over it is bounded by the partition count.
    offsets = counts.select(
        "_pos_pid",
        (F.sum("_pos_n").over(Window.orderBy("_pos_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_pos_off"))
    out = (ordered.join(F.broadcast(offsets), pid == F.col("_pos_pid"), "inner")
           .withColumn(name, F.coalesce(F.col("_pos_off"), F.lit(0))
                       + F.col(mid).bitwiseAND(F.lit((1 << 33) - 1)) + 1)
           .drop(mid, "_pos_pid", "_pos_off"))
    return out


def select_fields(df: DataFrame, fields: Sequence[tuple[str, str | Column]]) -> DataFrame:
    """Pick, order and rename fields from (output name, field or Column) pairs."""
    return df.select(*[(F.col(f) if isinstance(f, str) else f).alias(h) for h, f in fields])


def preview_featured(df: DataFrame, limit: int = 10) -> DataFrame:
    """The first ``limit`` featured properties by ascending id, with position."""
    featured = filter_criteria(df, "featured", "Yes")
    return page_results(featured, sort=(), page=1, limit=limit, tie_breaker="id")
