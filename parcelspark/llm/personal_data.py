"""Personal data found by anchors and local parsers.

One pass of an Aho-Corasick automaton finds the places where personal data can
be: at-signs, plus signs, digits, schemes and identifier cues.  At each anchor a
small deterministic parser expands to the boundaries and validates the span, so
the work is linear in the text even where a pattern search would not be.

Kinds: ``email``; ``ip`` (four numbers up to 255); ``card`` (16 to 19 digits
that pass the Luhn check); ``phone`` (international, 8 to 15 digits); ``address``
(a web address that carries a login); ``account`` (an identifier after a cue such
as "account" or "IBAN").  The first four keep the leftmost match at each place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.llm.common import prepare_workers, read_documents

KINDS = ("email", "ip", "card", "phone", "address", "account")
BASE_KINDS = KINDS[:4]
CUES = ("account", "acct", "iban", "konto", "compte", "cuenta", "passport", "ssn")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]{0,20}$")
_LOGIN = re.compile(r"[A-Za-z0-9._~%!$&'()*+,;=:-]+@[A-Za-z0-9.-]+(:[0-9]+)?")
_IDENTIFIER = re.compile(r"(?: ?(?:no|nr|number)\b\.?)?[ :#=]{1,3}([A-Z]{0,3}[0-9](?:[ -]?[0-9A-Z]){6,32})\b")

_automaton: list = []


def _anchors():
    if not _automaton:
        found = ahocorasick.Automaton()
        for kind, texts in {"email": "@", "phone": "+", "digit": "0123456789", "address": ["://"],
                            "account": [f(c) for c in CUES for f in (str.lower, str.upper, str.capitalize)]}.items():
            for text in texts:
                found.add_word(text, kind)
        found.make_automaton()
        _automaton.append(found)
    return _automaton[0]


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """(start, end) of all spans by kind, in characters, end exclusive."""
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)  # up to where each kind has been decided
    last_at = -1
    for at, anchor in _anchors().iter(text):
        if anchor == "digit":
            if at >= done["card"] and (m := _CARD.match(text, at)):
                done["card"] = m.end()
                if m.end() - at >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
                    spans["card"].append(m.span())
            if at >= done["ip"] and not (at and "0" <= text[at - 1] <= "9") and (m := _IP.match(text, at)):
                done["ip"] = m.end()
                if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
                    spans["ip"].append(m.span())
        elif anchor == "email":
            low = max(done["email"], last_at + 1)
            last_at = at
            start = low + len(text[low:at].rstrip(_LOCAL))
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                done["email"] = m.end()
                spans["email"].append((start, m.end()))
        elif anchor == "phone":
            if at >= done["phone"] and (m := _PHONE.match(text, at)):
                done["phone"] = m.end()
                if 8 <= len(_digits(m[0])) <= 15:
                    spans["phone"].append(m.span())
        elif anchor == "address":
            scheme = _SCHEME.search(text[max(0, at - 23):at - 2])
            if scheme and (m := _LOGIN.match(text, at + 1)):
                start = at - 2 - len(scheme[0])
                if start >= done["address"]:
                    done["address"] = m.end()
                    spans["address"].append((start, m.end()))
        elif (m := _IDENTIFIER.match(text, at + 1)) and m.start(1) >= done["account"] and len(_digits(m[1])) >= 6:
            done["account"] = m.end(1)
            spans["account"].append(m.span(1))
    return spans


def listed(spans: dict[str, list[tuple[int, int]]], kinds: tuple[str, ...]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in kinds for start, end in sorted(spans[kind]))


def redacted(text: str, spans: dict[str, list[tuple[int, int]]]) -> str:
    """``text`` with every span (overlapping ones together) replaced by its kind."""
    parts, done = [], 0
    for start, end, kind in sorted((s, -e, k) for k in KINDS for s, e in spans[k]):
        end = -end
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


_LISTED = ", ".join(f"n_{k} long" for k in BASE_KINDS) + ", base_spans string, spans string"


def _span_lists(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        found = [find_spans(t) for t in texts]
        yield pd.DataFrame({f"n_{k}": pd.Series([len(s[k]) for s in found], dtype="int64") for k in BASE_KINDS}
                           | {"base_spans": [listed(s, BASE_KINDS) for s in found],
                              "spans": [listed(s, KINDS) for s in found]})


def _redact(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([redacted(t, find_spans(t)) for t in texts], dtype=object)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and positions of the personal data in every text (null: none)."""
    prepare_workers(docs.sparkSession)
    find = F.pandas_udf(_span_lists, _LISTED)
    return docs.select(id_col, find(F.coalesce(text_col, F.lit(""))).alias("found")).select(id_col, "found.*")


def redact(text: Column) -> Column:
    """``text`` with its personal data replaced by the kind; null stays null."""
    return F.when(text.isNotNull(), F.pandas_udf(_redact, "string")(F.coalesce(text, F.lit(""))))


def run_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """List the personal data in all documents, as positions and a digest."""
    found = personal_data(read_documents(spark, root))
    return found.select("doc_id", *(f"n_{k}" for k in BASE_KINDS), F.sha2("base_spans", 256).alias("base_sha256"), "spans")
