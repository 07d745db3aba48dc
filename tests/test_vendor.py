"""Requests and vendor replies: validation, normalization reasons, ingestion."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from quoteflow.plans.reports import vendor_error_report
from quoteflow.sources.tables import read_table

import brute

T0 = dt.datetime(2024, 3, 5, 7, 5)


def _body(**over):
    # A made-up vendor reply; keyword arguments replace or drop labels.
    q = dict(zip(brute.LABELS, ["BTC", "Bitcoin", "USD", "US Dollar", "27000.50000000",
                                "2024-03-05 07:04:05", "UTC", "27000.12345678", "27001.00000000"]))
    for k, v in over.items():
        label = next(lb for lb in brute.LABELS if lb.startswith(k.replace("_", " ") + "."))
        if v is None:
            q.pop(label)
        else:
            q[label] = v
    return json.dumps({"Realtime Currency Exchange Rate": q})


REPLIES = [
    (200, _body(), None),
    (200, _body(**{"8": "2.13e-6"}), None),
    (200, _body()[:-2] + ', "10. Source": "x"}}', None),
    (500, "<html>oops</html>", "http_error"),
    (200, None, "http_error"),
    (200, '{"Information": "rate limit"}', "not_a_quote"),
    (200, _body()[:40], "not_a_quote"),
    (200, _body(**{"9": None}), "missing_field"),
    (200, _body(**{"8": "-"}), "bad_price"),
    (200, _body(**{"8": ""}), "bad_price"),
    (200, _body(**{"5": "NaN"}), "bad_price"),
    (200, _body(**{"9": "1e400"}), "bad_price"),
    (200, _body(**{"6": "2024-02-30 03:04:05"}), None),
]


def _responses(spark):
    rows = [(i, i, T0, s, b) for i, (s, b, _) in enumerate(REPLIES)]
    return spark.createDataFrame(rows, "response_id long, request_id long, fetched_at timestamp, "
                                       "http_status int, body string")


def _rows(spark, folder, name):
    return [r.asDict() for r in read_table(spark, folder, name).collect()]


def test_error_report_matches_python(spark, tiny):
    got = {(r.date, r.reason): r.replies for r in vendor_error_report(spark, tiny).collect()}
    want = {}
    for r in _rows(spark, tiny, "vendor_responses"):
        reason = brute.normalize_reply(r["http_status"], r["body"])[1]
        if reason:
            k = (r["fetched_at"].date(), reason)
            want[k] = want.get(k, 0) + 1
    assert got == want
