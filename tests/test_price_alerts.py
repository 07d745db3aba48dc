"""Price alerts against a plain loop over the log, however the log is cut into batches."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quoteflow.plans.ticks import read_log
from quoteflow.streaming.alerts import BASE_SCHEMA, follow_prices

import brute


def alerts_of(messages: list[dict], threshold: str) -> list[tuple]:
    newest, base, out = {}, {}, []
    for m in sorted(messages, key=lambda m: m["seq"]):
        ts, bid, ticker = brute.quote_time(m["last_refreshed"]), m["bid_price"], m["ticker"]
        if ts is None or bid is None or bid <= 0 or ts <= newest.get(ticker, dt.datetime.min):
            continue
        newest[ticker] = ts
        if ticker in base and abs(bid - base[ticker][1]) < Decimal(threshold) * base[ticker][1]:
            continue
        if ticker in base:
            out.append((ticker, m["seq"], ts, bid, *base[ticker], float(bid) / float(base[ticker][1]) - 1))
        base[ticker] = (m["seq"], bid)
    return sorted(out)


def test_batches_of_any_size_give_the_same_alerts(spark):
    at = dt.datetime(2024, 1, 1)
    # A move of exactly the threshold counts; a late quote and one of an equal time do not.
    quotes = [(1, 0, "100"), (2, 1, "100.999999999999999999"), (3, 1, "200"), (4, 0, "300"), (5, 2, "101"), (6, 3, "99.99"), (7, 4, "1")]
    rows = [(t, seq, at + dt.timedelta(minutes=m), Decimal(bid)) for t in ("a", "A") for seq, m, bid in quotes]
    messages = spark.createDataFrame(rows * 2, "ticker string, seq long, ts timestamp, bid_price decimal(38,18)")
    for size in (1, 3, 9):
        bases, found = spark.createDataFrame([], BASE_SCHEMA), []
        for start in range(1, 8, size):
            out = follow_prices(messages.where(F.col("seq").between(start, start + size - 1)), bases).collect()
            found += [(r.ticker, r.seq, r.base_seq) for r in out if r.seq is not None]
            bases = spark.createDataFrame([(r.ticker, r.ts, r.base_seq, r.base_price) for r in out if r.seq is None], BASE_SCHEMA)
        assert sorted(found) == [(t, *pair) for t in ("A", "a") for pair in ((5, 1), (6, 5), (7, 6))], size
