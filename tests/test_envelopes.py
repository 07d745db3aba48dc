"""Delivery envelopes: unnesting, base64 and UTF-8 checks, redelivery, tick build."""

from __future__ import annotations

import datetime as dt

from quoteflow.plans import reports as jobs
from quoteflow.sources.envelopes import decode_envelopes
from quoteflow.sources.tables import read_table

import brute


def _batches(spark, folder):
    return [r.asDict(recursive=True) for r in read_table(spark, folder, "delivery_batches").collect()]


def _expected(batches):
    rows = {}
    for b in batches:
        for pos, rec in enumerate(b["records"]):
            k = rec["kinesis"]
            payload, error = brute.b64_payload(k["data"])
            stamp = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=round(k["approximateArrivalTimestamp"] * 1e6))
            rows[(b["batch_id"], pos)] = (b["attempt"], int(k["sequenceNumber"]), k["partitionKey"],
                                          stamp, payload, error)
    return rows


def _check_decode(spark, folder):
    got = {(r.batch_id, r.position): (r.attempt, r.seq, r.partition_key, r.arrival_ts, r.payload, r.error)
           for r in jobs.decode_delivery_envelopes(spark, folder).collect()}
    assert got == _expected(_batches(spark, folder))


def test_decode_matches_python_small(spark, small):
    _check_decode(spark, small)


def test_decode_matches_python_odd(spark, odd):
    _check_decode(spark, odd)


def test_bad_records_are_marked(spark):
    # Made-up envelope records: valid, "!!!", cut short, and bytes that are not UTF-8.
    rec = "struct<eventID string, eventSource string, kinesis struct<partitionKey string, " \
          "sequenceNumber string, data string, approximateArrivalTimestamp double>>"
    datas = ["eyJhIjogMX0=", "!!!", "eyJhIjogMX0", "//4="]
    records = [(None, None, ("k", str(i), d, 1.5)) for i, d in enumerate(datas)]
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), 1, records)],
                               f"batch_id long, invoked_at timestamp, attempt int, records array<{rec}>")
    got = [(r.position, r.payload, r.error) for r in decode_envelopes(df).orderBy("position").collect()]
    assert got == [(0, '{"a": 1}', None), (1, None, "bad_base64"), (2, None, "bad_base64"),
                   (3, None, "bad_utf8")]


def test_redelivery_matches_python(spark, small):
    got = {r.seq: (r.deliveries, r.first_invoked, r.last_invoked, r.max_attempt)
           for r in jobs.envelope_redelivery(spark, small).collect()}
    want = {}
    for b in _batches(spark, small):
        for rec in b["records"]:
            s = int(rec["kinesis"]["sequenceNumber"])
            ids, lo, hi, att = want.get(s, (set(), b["invoked_at"], b["invoked_at"], b["attempt"]))
            ids.add(b["batch_id"])
            want[s] = (ids, min(lo, b["invoked_at"]), max(hi, b["invoked_at"]), max(att, b["attempt"]))
    assert got == {s: (len(i), lo, hi, a) for s, (i, lo, hi, a) in want.items()}


def test_ticks_from_envelopes_match_python(spark, small, workdir):
    got = {(r.ticker, r.last_refreshed): (r.seq, r.bid_price, r.date) for r in
           jobs.materialize_ticks_from_envelopes(spark, small, f"{workdir}/t").collect()}
    rows, seen = [], set()
    for b in _batches(spark, small):
        for rec in b["records"]:
            k = rec["kinesis"]
            seq = int(k["sequenceNumber"])
            if seq in seen:
                continue
            seen.add(seq)
            try:
                value = __import__("base64").b64decode(k["data"], validate=True)
            except ValueError:
                continue
            rows.append({"seq": seq, "key": k["partitionKey"], "value": value, "arrival_ts": None})
    good, _ = brute.parse_log(rows)
    want = {k: (v["seq"], v["bid_price"], v["date"]) for k, v in brute.tick_table(good.values()).items()}
    assert got == want and want
