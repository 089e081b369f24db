"""What the text operators share: reading documents, tokenizer files, row keys."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.session import ship_package
from parcelspark.sources.tables import read_table


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable in the Python workers."""
    ship_package(spark)


def whole_row(df: DataFrame) -> Column:
    """All columns as one struct, so that none can clash with an operator's own."""
    return F.struct(*(F.col(f"`{c.replace('`', '``')}`") for c in df.columns))


def text_key(text: str | Column = "text") -> Column:
    """A 64-bit key that, next to the id, names a row's text."""
    return F.xxhash64(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A 64-bit name for a row: equal only for rows with equal id and text."""
    return F.xxhash64(F.col(id_col), F.coalesce(text_col, F.lit("")))


def list_array(parts: list, value_type: pa.DataType) -> pa.ListArray:
    """An Arrow list column from one numpy array a row."""
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    values = np.concatenate(parts) if parts else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, value_type))
