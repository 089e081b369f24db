"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

import decimal
import glob
import math
import os

import duckdb


def duckdb_result(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if v is None:
        return ("\0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalized(rows, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def assert_same(spark_df, root, sql, digits=6):
    cols, expected = duckdb_result(root, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    a, b = normalized(got, digits), normalized(expected, digits)
    assert len(a) == len(b), (len(a), len(b))
    assert a == b
