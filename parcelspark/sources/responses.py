"""Stored responses of the hosted property service, decoded as its client does.

A response row holds the HTTP status and the raw body.  One strict pass over a
body tells whether it is JSON, reads its ``success`` flag and cuts its ``rows``
into one text for each record.  Bodies of any size are read, in parallel, in
Arrow batches; the records are then typed by built-in expressions.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from json.decoder import scanstring

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspark.session import ship_package

_BLANKS = re.compile(r"[ \t\n\r]*")
_SCALAR = re.compile(r"true|false|null|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?")
_CLOSE = {"[": "]", "{": "}"}
# Spark's JSON reader refuses numbers of more than 1,000 digits and values nested 1,000 deep.
LONG_NUMBER = 1000
DEEP = 500


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _blanks(text: str, at: int) -> int:
    return _BLANKS.match(text, at).end()


def _expect(text: str, at: int, signs: str) -> int:
    at = _blanks(text, at)
    if at == len(text) or text[at] not in signs:
        raise ValueError(f"one of {signs} expected at {at}")
    return at


def _key(text: str, at: int) -> tuple[str, int]:
    """The key of the object member at ``at`` and where its value starts."""
    key, end = scanstring(text, _expect(text, at, '"') + 1, True)
    return key, _blanks(text, _expect(text, end, ":") + 1)


def skip_value(text: str, at: int) -> tuple[int, int]:
    """(end, depth) of the JSON value at ``at``, nested as deep as it may be."""
    opened, depth = [], 0
    while True:
        sign = text[at:at + 1]
        if sign and sign in "[{":
            opened.append(sign)
            depth = max(depth, len(opened))
            at = _blanks(text, at + 1)
            if text[at:at + 1] != _CLOSE[sign]:
                at = _key(text, at)[1] if sign == "{" else at
                continue
            opened.pop()
            at += 1
        elif sign == '"':
            at = scanstring(text, at + 1, True)[1]
        else:
            scalar = _SCALAR.match(text, at)
            if not scalar:
                raise ValueError(f"a value expected at {at}")
            at = scalar.end()
        while opened:
            at = _expect(text, at, "," + _CLOSE[opened[-1]])
            if text[at] == ",":
                at = _key(text, at + 1)[1] if opened[-1] == "{" else _blanks(text, at + 1)
                break
            opened.pop()
            at += 1
        else:
            return at, depth


def read_envelope(body: bytes | None) -> tuple[bool, bool | None, list[str] | None]:
    """(is JSON, top-level ``success`` if boolean, texts of the top-level ``rows``).

    JSON means valid UTF-8 holding one complete value.  Of a repeated key the
    last value counts, at any depth.  Numbers keep the digits they were sent with.
    In a record, numbers too long and values nested too deep for Spark's reader
    become strings of their text, so that its other fields can be read.
    """
    rewrite = []

    def members(pairs: list) -> dict:
        found = dict(pairs)
        if len(found) < len(pairs):
            rewrite.append(True)
        return found

    def number(kind):
        def read(digits: str):
            if len(digits) < LONG_NUMBER:
                return kind(digits)
            rewrite.append(True)
            return digits
        return read

    decoder = json.JSONDecoder(object_pairs_hook=members, parse_constant=_no_constant,
                               parse_int=number(int), parse_float=number(float))

    def value(at: int):
        """The value at ``at``, or its text if it is nested deep, and its end."""
        try:
            found, end = decoder.raw_decode(text, at)
            if text.count("[", at, end) + text.count("{", at, end) <= DEEP or skip_value(text, at)[1] <= DEEP:
                return found, end
        except RecursionError:
            end = skip_value(text, at)[0]
        rewrite.append(True)
        return text[at:end], end

    def each(at: int, close: str, read) -> int:
        """Read every item from ``at`` on; ``read`` takes its start and returns its end."""
        start = _blanks(text, at)
        if text[start:start + 1] == close:
            return start + 1
        while True:
            end = _expect(text, read(start), "," + close)
            if text[end] == close:
                return end + 1
            start = _blanks(text, end + 1)

    def record(at: int) -> int:
        rewrite.clear()
        found, end = value(at)
        if isinstance(found, str) and text[at] == "{":
            found = {}

            def field(start: int) -> int:
                key, start = _key(text, start)
                found[key], stop = value(start)
                return stop
            each(at + 1, "}", field)
        rows.append(json.dumps(found) if rewrite else text[at:end])
        return end

    def top_level(at: int) -> int:
        nonlocal success, rows
        key, at = _key(text, at)
        if key == "rows":
            rows = [] if text[at:at + 1] == "[" else None
            if rows is not None:
                return each(at + 1, "]", record)
        found, end = value(at)
        if key == "success":
            success = found if isinstance(found, bool) else None
        return end

    success, rows = None, None
    try:
        text = (body or b"").decode("utf-8")
        at = _blanks(text, 0)
        end = each(at + 1, "}", top_level) if text[at:at + 1] == "{" else value(at)[1]
        if _blanks(text, end) < len(text):
            raise ValueError("text after the value")
        return True, success, rows
    except ValueError:
        return False, None, None


def _read_envelopes(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for bodies in batches:
        yield pd.DataFrame([read_envelope(b) for b in bodies], columns=["is_json", "success", "records"], dtype=object)


def decode_responses(responses: DataFrame) -> DataFrame:
    """Add outcome, success, server_response_code, row_count, byte_length and
    ``records`` (the JSON text of each element of ``rows``) to each response."""
    ship_package(responses.sparkSession)
    body, status = F.col("body"), F.col("status_code")
    read = F.pandas_udf(_read_envelopes, "is_json boolean, success boolean, records array<string>")
    df = responses.withColumn("_read", read(body))
    outcome = (F.when(status <= 399, F.when(F.col("_read.is_json"), "json").otherwise("bytes"))
               .when(F.length(body) == 0, "failure")
               .when(F.col("_read.is_json"), "json")
               .otherwise("reject"))
    df = df.withColumn("outcome", outcome)
    is_json, failed = F.col("outcome") == "json", F.col("outcome") == "failure"
    return (df.withColumn("success", F.when(failed, F.lit(False)).when(is_json, F.col("_read.success")))
            .withColumn("server_response_code", F.when(failed, status))
            .withColumn("records", F.when(is_json, F.col("_read.records")))
            .withColumn("row_count", F.when(F.col("records").isNotNull(), F.size("records")).cast("int"))
            .withColumn("byte_length", F.length(body).cast("int")).drop("_read"))


def delivers_records() -> Column:
    """Whether a decoded response delivers records: JSON, status below 400, success true."""
    return (F.col("outcome") == "json") & (F.col("status_code") < 400) & F.col("success").eqNullSafe(True)


def successful_responses(decoded: DataFrame) -> DataFrame:
    """Responses that deliver records."""
    return decoded.filter(delivers_records())


def explode_response_rows(decoded: DataFrame, fields: dict[str, str]) -> DataFrame:
    """One row per element of each response's ``rows`` array, with its 0-based
    ``position`` and the requested fields (name -> Spark type) taken by exact
    key; a missing key or JSON null gives NULL."""
    df = decoded.select("*", F.posexplode("records").alias("position", "_text")).withColumn("_elem", F.try_parse_json("_text"))
    return df.select(*[c for c in decoded.columns], F.col("position").cast("int").alias("position"),
                     *[F.try_variant_get(F.col("_elem"), f"$.{name}", dtype).alias(name)
                       for name, dtype in fields.items()])


def rejected_responses(decoded: DataFrame) -> DataFrame:
    """Responses delivering no usable records, with the reason."""
    o, code = F.col("outcome"), F.col("status_code")
    reason = (F.when(o.isin("reject", "bytes"), "not_json")
              .when((o == "failure") | ((o == "json") & (code >= 400)), "http_error")
              .when((o == "json") & (code < 400) & ~F.col("success").eqNullSafe(True), "success_false"))
    return decoded.withColumn("reason", reason).filter(F.col("reason").isNotNull())
