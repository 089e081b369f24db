import decimal
import json

import pytest

from parcelspark.plans import responses as rp
from parcelspark.sources.tables import read_table
from tests.conftest import sf_dir


def _strict_json(text):
    def bad_constant(name):
        raise ValueError(name)
    return json.loads(text, parse_constant=bad_constant)


def decode_one(status, body):
    """Plain-Python decoding of one stored response."""
    body = bytes(body)
    doc, is_json = None, False
    try:
        doc = _strict_json(body.decode("utf-8"))
        is_json = True
    except (UnicodeDecodeError, ValueError):
        pass
    if status <= 399:
        outcome = "json" if is_json else "bytes"
    elif len(body) == 0:
        outcome = "failure"
    else:
        outcome = "json" if is_json else "reject"
    success = None
    rows = None
    if outcome == "json" and isinstance(doc, dict):
        s = doc.get("success")
        success = s if isinstance(s, bool) else None
        rows = len(doc["rows"]) if isinstance(doc.get("rows"), list) else None
    if outcome == "failure":
        success = False
    return outcome, success, status if outcome == "failure" else None, rows, len(body), doc


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def responses(request, spark):
    return read_table(spark, sf_dir(request.param), "api_responses")


def test_decode_matches_python(responses):
    raw = {r.response_id: r for r in responses.collect()}
    got = {r.response_id: tuple(r)[1:] for r in rp.decode_responses(responses).collect()}
    assert set(got) == set(raw)
    for rid, r in raw.items():
        assert got[rid] == decode_one(r.status_code, r.body)[:5], rid


def test_made_up_bodies(spark):
    # made-up response bodies for the test, including truncated and trailing text
    rows = [(1, 200, b'{"success": true, "rows": [{"id": 1}]}'), (2, 200, b'{"a":1} x'),
            (3, 200, b'[1,2]]'), (4, 404, b''), (5, 500, b'<html>oops</html>'),
            (6, 400, b'{"success": false}'), (7, 200, b'\xff\xd8\xff'), (8, 200, b'{"a":1,"a":2}'),
            (9, 200, b' {"success": "true"} ')]
    df = spark.createDataFrame(rows, "response_id long, status_code int, body binary")
    got = {r.response_id: (r.outcome, r.success) for r in rp.decode_responses(df).collect()}
    assert got == {1: ("json", True), 2: ("bytes", None), 3: ("bytes", None), 4: ("failure", False),
                   5: ("reject", None), 6: ("json", False), 7: ("bytes", None), 8: ("json", None),
                   9: ("json", None)}


def _successful_property_rows(raw):
    out = []
    for r in raw:
        if r.endpoint not in rp.PROPERTY_ENDPOINTS:
            continue
        outcome, success, _, _, _, doc = decode_one(r.status_code, r.body)
        if outcome == "json" and success is True and r.status_code < 400 and isinstance(doc.get("rows"), list):
            out.append((r, doc["rows"]))
    return out


def _typed(e, key, kind):
    v = e.get(key) if isinstance(e, dict) else None
    if v is None:
        return None
    if kind == "decimal":
        return decimal.Decimal(str(v)).quantize(decimal.Decimal("0.01"))
    if kind == "double":
        return float(v)
    if kind == "bigint":
        return int(v)
    return v if isinstance(v, str) else json.dumps(v)


def test_response_rows(responses):
    expected = []
    for r, rows in _successful_property_rows(responses.collect()):
        for i, e in enumerate(rows):
            expected.append((r.response_id, i, _typed(e, "id", "bigint"), _typed(e, "parcelNumber", "s"),
                             _typed(e, "propertyAddress1", "s"), _typed(e, "postalCode", "s"),
                             _typed(e, "propertyClass", "s"), _typed(e, "neighborhood", "s"),
                             _typed(e, "askingPrice", "decimal"), _typed(e, "zonedAs", "s"),
                             _typed(e, "parcelSquareFootage", "double"), _typed(e, "currentStatus", "s")))
    got = [tuple(r) for r in rp.response_rows(responses).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_rejects(responses):
    expected = {}
    for r in responses.collect():
        if r.endpoint == "image/view":
            continue
        outcome, success, _, _, _, _ = decode_one(r.status_code, r.body)
        reason = None
        if outcome in ("reject", "bytes"):
            reason = "not_json"
        elif outcome == "failure" or (outcome == "json" and r.status_code >= 400):
            reason = "http_error"
        elif success is not True:
            reason = "success_false"
        if reason:
            expected[r.response_id] = (r.endpoint, r.status_code, reason)
    got = {r.response_id: (r.endpoint, r.status_code, r.reason) for r in rp.response_rejects(responses).collect()}
    assert got == expected


def _latest(candidates):
    return max(candidates, key=lambda r: (r.requested_at, r.response_id)) if candidates else None


def test_reference_list_and_published_rebuild(responses):
    raw = responses.collect()
    ok = []
    for r in raw:
        outcome, success, _, _, _, doc = decode_one(r.status_code, r.body)
        if outcome == "json" and success is True and r.status_code < 400:
            ok.append((r, doc))
    by_class = {}
    for r, doc in ok:
        if r.endpoint.startswith("referenceData/list/"):
            by_class.setdefault(r.endpoint[len("referenceData/list/"):], []).append((r, doc))
    expected = []
    for cls, items in by_class.items():
        best = max(items, key=lambda x: (x[0].requested_at, x[0].response_id))
        for i, e in enumerate(best[1].get("rows") or []):
            expected.append((cls, i, _typed(e, "code", "s"), _typed(e, "label", "s")))
    got = [tuple(r) for r in rp.reference_list(responses).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)

    pubs = [(r, doc) for r, doc in ok if r.endpoint == rp.PUBLISHED_ENDPOINT]
    got = sorted(tuple(r) for r in rp.published_inventory_from_responses(responses).collect())
    if not pubs:
        assert got == []
        return
    best = max(pubs, key=lambda x: (x[0].requested_at, x[0].response_id))
    assert [g[0] for g in got] == list(range(1, len(best[1]["rows"]) + 1))
    assert [g[1] for g in got] == [_typed(e, "parcelNumber", "s") for e in best[1]["rows"]]


def test_envelopes_are_read_strictly():
    """Made-up bodies."""
    from parcelspark.sources.responses import read_envelope

    assert read_envelope(b'{"success":true,"rows":[{"id":1,"id":2},{"a":1.50}]}') == (True, True, ['{"id": 2}', '{"a":1.50}'])
    assert read_envelope(b'{"success":true,"success":false,"rows":[]} ') == (True, False, [])
    assert read_envelope(b' [1, 2] ') == (True, None, None)
    for body in (b"{'success':true}", b'{"a":"x\ny"}', b"[1] x", b"", None, b'{"rows":[1,]}', b'{"a":1,}', b'{"a":NaN}',
                 b"\xff", b'{"rows":[1', b'{"rows":[1]', b"{,}"):
        assert read_envelope(body) == (False, None, None), body


def test_large_bodies_keep_their_rows():
    from parcelspark.sources.responses import read_envelope

    record = b'{"id":1,"text":"' + b"x" * 1_000_000 + b'"}'
    ok, success, rows = read_envelope(b'{"success":true,"rows":[' + b",".join([record] * 140) + b"]}")
    assert ok and success and len(rows) == 140


def test_long_numbers_and_deep_nesting_keep_their_rows(spark):
    """Made-up bodies that Python's and Spark's JSON readers refuse by default."""
    deep = b"[" * 50_000 + b"]" * 50_000
    body = (b'{"success":true,"rows":[{"id":1,"parcelNumber":' + b"9" * 5000 + b'},{"id":2,"neighborhood":' + deep
            + b'},{"id":3,"askingPrice":1.' + b"0" * 2000 + b'},' + deep + b'],"more":' + deep + b"}")
    df = spark.createDataFrame([(1, "property/summary", 200, bytearray(body)), (2, "property/summary", 200, bytearray(body[:-2]))],
                               "response_id long, endpoint string, status_code int, body binary")
    assert [(r.outcome, r.row_count) for r in rp.decode_responses(df).orderBy("response_id").collect()] == [("json", 4), ("bytes", None)]
    rows = rp.response_rows(df).orderBy("position").collect()
    assert [r.id for r in rows] == [1, 2, 3, None]
    assert rows[0].parcelNumber == "9" * 5000 and rows[1].neighborhood == deep.decode() and rows[2].askingPrice == 1
