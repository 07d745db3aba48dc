"""Reports and audits against plain-Python versions over the small tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from quoteflow.plans import reports as jobs
from quoteflow.plans.ticks import read_log
from quoteflow.sources.tables import read_table

import brute


@pytest.fixture(scope="module")
def parsed(spark, small):
    log = [r.asDict() for r in read_log(spark, small).collect()]
    good, bad = brute.parse_log(log)
    ticks = brute.tick_table(good.values())
    return {"log": log, "good": good, "bad": bad, "ticks": ticks}


def test_producer_retries(spark, small, parsed):
    got = {r.seq: (r.first_seq, r.delay_ms) for r in jobs.producer_retries(spark, small).collect()}
    groups = defaultdict(list)
    seen = set()
    for r in parsed["log"]:
        if r["seq"] not in seen:
            seen.add(r["seq"])
            groups[(r["key"], bytes(r["value"]))].append(r)
    want = {}
    for rows in groups.values():
        first = min(rows, key=lambda r: r["seq"])
        for r in rows:
            if r["seq"] != first["seq"]:
                delta = r["arrival_ts"] - first["arrival_ts"]
                want[r["seq"]] = (first["seq"], math.floor(delta / dt.timedelta(milliseconds=1)))
    assert got == want and want


def test_tick_revisions(spark, small, parsed):
    got = {(r.ticker, r.last_refreshed): (r.versions, r.distinct_bids, r.first_bid, r.last_bid)
           for r in jobs.tick_revisions(spark, small).collect()}
    by_key = defaultdict(list)
    for m in parsed["good"].values():
        by_key[(m["ticker"], m["last_refreshed"])].append(m)
    want = {}
    for k, ms in by_key.items():
        if len(ms) >= 2:
            ms.sort(key=lambda m: m["seq"])
            bids = {m["bid_price"] for m in ms if m["bid_price"] is not None}
            want[k] = (len(ms), len(bids), ms[0]["bid_price"], ms[-1]["bid_price"])
    assert got == want and want


def test_hourly_bid_range(spark, small, parsed):
    got = {(r.ticker, r.hour_start): tuple(r)[2:] for r in jobs.hourly_bid_range(spark, small).collect()}
    groups = defaultdict(list)
    for t in parsed["ticks"].values():
        ts = brute.quote_time(t["last_refreshed"])
        if ts:
            groups[(t["ticker"], ts.replace(minute=0, second=0))].append(dict(t, ts=ts))
    want = {}
    for k, rows in groups.items():
        bids = [r for r in rows if r["bid_price"] is not None]
        first = min(bids, key=lambda r: (r["ts"], -r["seq"]))["bid_price"] if bids else None
        last = max(bids, key=lambda r: (r["ts"], r["seq"]))["bid_price"] if bids else None
        vals = [r["bid_price"] for r in bids]
        want[k] = (len(rows), first, last, min(vals) if vals else None, max(vals) if vals else None)
    assert got == want


def test_spread_stats(spark, small, parsed):
    got = {(r.ticker, r.date): (r.ticks, r.avg_spread, r.max_spread, r.crossed)
           for r in jobs.spread_stats(spark, small).collect()}
    groups = defaultdict(list)
    for t in parsed["ticks"].values():
        if t["date"] and t["bid_price"] is not None and t["ask_price"] is not None:
            groups[(t["ticker"], t["date"])].append(t["ask_price"] - t["bid_price"])
    want = {k: (len(v), (sum(v) / len(v)).quantize(brute.Q22, rounding="ROUND_HALF_UP"), max(v),
                sum(1 for x in v if x < 0)) for k, v in groups.items()}
    assert got == want


def test_late_ticks(spark, small, parsed):
    got = {(r.ticker, r.last_refreshed): (r.seq, r.last_run, r.reason)
           for r in jobs.late_ticks_missed_by_lake(spark, small).collect()}
    want = {}
    for k, t in parsed["ticks"].items():
        if not brute.is_padded(t["last_refreshed"]):
            want[k] = (t["seq"], None, "unpadded_time")
            continue
        ts = brute.quote_time(t["last_refreshed"])
        last_run = ts.replace(minute=0, second=0) + dt.timedelta(hours=2, minutes=17)
        if t["arrival_ts"] > last_run:
            want[k] = (t["seq"], last_run, "late")
    assert got == want and want


def test_watchlist_coverage(spark, small, parsed):
    got = {(r.from_currency, r.to_currency): tuple(r)[2:] for r in jobs.watchlist_coverage(spark, small).collect()}
    want = {}
    for w in read_table(spark, small, "pair_watch").collect():
        ms = [m for m in parsed["good"].values()
              if (m["from_currency_code"], m["to_currency_code"]) == (w.from_currency, w.to_currency)]
        want[(w.from_currency, w.to_currency)] = (
            w.active, len(ms), len({m["last_refreshed"] for m in ms}),
            min((m["arrival_ts"] for m in ms), default=None), max((m["arrival_ts"] for m in ms), default=None))
    assert got == want


def test_stale_vendor_quotes(spark, small):
    got = {(r.from_currency_code, r.to_currency_code): (r.replies, r.repeats)
           for r in jobs.stale_vendor_quotes(spark, small).collect()}
    series = defaultdict(list)
    for r in read_table(spark, small, "vendor_responses").collect():
        q, reason = brute.normalize_reply(r.http_status, r.body)
        if not reason:
            series[(q["from_currency_code"], q["to_currency_code"])].append((r.fetched_at, r.response_id, q))
    want = {}
    for k, rows in series.items():
        rows.sort(key=lambda x: (x[0], x[1]))
        reps = sum(1 for a, b in zip(rows, rows[1:]) if a[2]["last_refreshed"] == b[2]["last_refreshed"])
        want[k] = (len(rows), reps)
    assert got == want


def test_vendor_latency_and_health(spark, small):
    reqs = {r.request_id: r for r in read_table(spark, small, "pair_requests").collect()}
    resps = read_table(spark, small, "vendor_responses").collect()
    lat = defaultdict(list)
    for r in resps:
        q = reqs.get(r.request_id)
        if q:
            us = (r.fetched_at - q.fired_at) // dt.timedelta(microseconds=1)
            lat[(q.fired_at.date(), q.from_currency, q.to_currency)].append(us)
    got = {(r.date, r.from_currency, r.to_currency): (r.replies, r.avg_latency_ms, r.max_latency_ms)
           for r in jobs.vendor_latency_daily(spark, small).collect()}
    assert set(got) == set(lat)
    for k, v in lat.items():
        assert got[k][0] == len(v) and got[k][2] == max(v) // 1000
        assert abs(got[k][1] - sum(v) / len(v) / 1000) < 1e-6
    health = {r.hour_start: tuple(r)[1:] for r in jobs.ingest_health_hourly(spark, small).collect()}
    want = defaultdict(lambda: [0, 0, 0, 0])
    for q in reqs.values():
        h = want[q.fired_at.replace(minute=0, second=0, microsecond=0)]
        h[0] += 1
        h[1] += q.from_currency is None or q.to_currency is None
    for r in resps:
        q = reqs.get(r.request_id)
        if q:
            h = want[q.fired_at.replace(minute=0, second=0, microsecond=0)]
            h[2] += 1
            h[3] += brute.normalize_reply(r.http_status, r.body)[1] is None
    assert health == {k: tuple(v) for k, v in want.items()}


def test_series_and_gaps(spark, small, parsed, workdir):
    got = {(r.ticker, r.last_refreshed): (r.position, r.prev_ts, r.gap_seconds)
           for r in jobs.ticker_series(spark, small, f"{workdir}/s").collect()}
    series = defaultdict(list)
    for t in parsed["ticks"].values():
        ts = brute.quote_time(t["last_refreshed"])
        if ts:
            series[t["ticker"]].append((ts, t["seq"], t["last_refreshed"]))
    want = {}
    for tk, rows in series.items():
        rows.sort()
        for i, (ts, _, lr) in enumerate(rows):
            prev = rows[i - 1][0] if i else None
            want[(tk, lr)] = (i + 1, prev, int((ts - prev).total_seconds()) if prev else None)
    assert got == want
    gaps = {(r.ticker, r.gap_end): r.gap_seconds for r in jobs.feed_gaps(spark, small).collect()}
    want_gaps = {}
    for tk, rows in series.items():
        for a, b in zip(rows, rows[1:]):
            if (b[0] - a[0]).total_seconds() > 300:
                want_gaps[(tk, b[0])] = int((b[0] - a[0]).total_seconds())
    assert gaps == want_gaps


def test_distinct_bids_as_float32(spark, small, parsed):
    import json
    got = {(r.last_refreshed, None if r.bid_price is None else
            ("nan" if r.bid_price != r.bid_price else float(np.float32(r.bid_price))))
           for r in jobs.distinct_bids(spark, small).collect()}
    want, seen = set(), set()
    for r in parsed["log"]:
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        try:
            obj = json.loads(bytes(r["value"]).decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        if not isinstance(obj, dict):
            continue
        lr = obj.get("last_refreshed")
        if not isinstance(lr, str) or lr < "2023-06-06 23:00:00":
            continue
        bid = obj.get("bid_price")
        bid = None if not isinstance(bid, (int, float)) else ("nan" if bid != bid else float(np.float32(bid)))
        want.add((lr, bid))
    assert got == want


def test_approximations(spark, small, parsed):
    exact = defaultdict(set)
    counts = defaultdict(int)
    for m in parsed["good"].values():
        ts = brute.quote_time(m["last_refreshed"])
        if ts:
            counts[(m["ticker"], ts.date())] += 1
            if m["bid_price"] is not None:
                exact[(m["ticker"], ts.date())].add(m["bid_price"])
    for r in jobs.approx_distinct_bids(spark, small).collect():
        k = (r.ticker, r.date)
        assert r.messages == counts[k]
        assert abs(r.distinct_bids - len(exact[k])) <= 0.05 * len(exact[k])
    bids = defaultdict(list)
    for t in parsed["ticks"].values():
        if t["date"] and t["bid_price"] is not None:
            bids[(t["ticker"], t["date"])].append(float(t["bid_price"]))
    for r in jobs.approx_bid_quantiles(spark, small).collect():
        vals = sorted(bids[(r.ticker, r.date)])
        n = len(vals)
        assert r.ticks == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_retention_and_archive(spark, small, parsed, workdir):
    as_of = dt.datetime(2024, 3, 15, 12)
    got = sorted((r.seq, r.arrival_ts) for r in jobs.log_retention(spark, small, as_of).collect())
    want = sorted((r["seq"], r["arrival_ts"]) for r in parsed["log"]
                  if as_of - dt.timedelta(hours=24) <= r["arrival_ts"] <= as_of)
    assert got == want
    path = f"{workdir}/archive"
    first = jobs.archive_log_by_hour(spark, small, path)
    again = jobs.archive_log_by_hour(spark, small, path)
    assert first.count() == again.count() == len({r["seq"] for r in parsed["log"]})
    row = again.first()
    assert len(row.arrival_hour) == 2 and row.arrival_date == row.arrival_ts.date()
    files = lambda: sorted(spark.read.parquet(path).inputFiles())
    before = files()
    kept = jobs.log_retention(spark, small, as_of, archive_path=path, table="kept_log")
    assert sorted((r.seq, r.arrival_ts) for r in kept.collect()) == sorted(set(want))
    listed = [name for name, in spark.newSession().sql("SHOW PARTITIONS kept_log").collect()]
    assert min(listed) == "arrival_date=2024-03-14/arrival_hour=12" and files() == before


def test_arrival_lag_percentiles(spark, small, parsed):
    lags = defaultdict(list)
    for m in parsed["good"].values():
        ts = brute.quote_time(m["last_refreshed"])
        if ts:
            lag = (m["arrival_ts"] - ts) // dt.timedelta(milliseconds=1)
            lags[(m["ticker"], m["arrival_ts"].replace(minute=0, second=0, microsecond=0))].append(lag)
    got = jobs.quote_arrival_lag(spark, small).collect()
    assert len(got) == len(lags)
    for r in got:
        vals = sorted(lags[(r.ticker, r.arrival_hour)])
        n = len(vals)
        assert r.messages == n and r.max_lag_ms == vals[-1]
        for q, v in ((0.5, r.p50_lag_ms), (0.95, r.p95_lag_ms)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - math.ceil(q * n)) for rk in ranks) <= max(1, 0.01 * n)
