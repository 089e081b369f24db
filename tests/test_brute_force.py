"""Jobs checked against plain-Python versions computed from the same rows."""

import datetime

import pytest
from parcelspark.sources.tables import read_table
from parcelspark.streaming.failure_rate import current_failure_rates, start_failure_rate
from parcelspark.sources.tables import table_path
from tests.conftest import sf_dir
from tests.test_responses import decode_one


def _title(text):
    if text is None:
        return None
    out, word = [], False
    for ch in text:
        if ch.isalnum():
            out.append(ch.lower() if word else ch.upper())
            word = True
        else:
            out.append(ch)
            word = False
    return "".join(out)


def test_hourly_health_brute_force(spark, tmp_path):
    root = sf_dir("sf0.1")
    start_failure_rate(spark, table_path(root, "api_responses"), str(tmp_path / "ck"), str(tmp_path / "out"))
    got = {(r.endpoint, r.hour_start): (r.responses, r.rejects) for r in
           current_failure_rates(spark, str(tmp_path / "out")).collect()}
    want = {}
    for r in read_table(spark, root, "api_responses").collect():
        outcome, success, _, _, _, _ = decode_one(r.status_code, r.body)
        if r.endpoint == "image/view":
            reject = r.status_code >= 400
        else:
            reject = (outcome in ("reject", "bytes", "failure") or (outcome == "json" and r.status_code >= 400)
                      or success is not True)
        hour = r.requested_at.replace(minute=0, second=0, microsecond=0)
        if hour.tzinfo is not None:
            hour = hour.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        n, k = want.get((r.endpoint, hour), (0, 0))
        want[(r.endpoint, hour)] = (n + 1, k + int(reject))
    got = {(e, h.replace(tzinfo=None) if h.tzinfo else h): v for (e, h), v in got.items()}
    assert got == want


def _dist_to_boundary(pt, parts):
    px, py = float(pt[0]), float(pt[1])
    best = float("inf")
    for p in parts:
        for r in p:
            for (x1, y1), (x2, y2) in zip(r, r[1:]):
                x1, y1, x2, y2 = float(x1), float(y1), float(x2), float(y2)
                dx, dy = x2 - x1, y2 - y1
                l2 = dx * dx + dy * dy
                t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((px - x1) * dx + (py - y1) * dy) / l2))
                ex, ey = px - x1 - t * dx, py - y1 - t * dy
                best = min(best, (ex * ex + ey * ey) ** 0.5)
    return best
