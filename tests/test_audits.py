"""Field types of schemaless messages, and currency routes whose ticks share one time."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quoteflow.plans.audits import field_types
from quoteflow.plans.markets import cross_rates, crossover_trades


def test_field_types_of_odd_objects(spark):
    # Made-up messages.
    want = {
        '{"a": "1", "b": 1, "c": true, "d": null, "e": {"x": 1}, "f": [1], "A ": 1.5}': {
            ("a", "string"), ("b", "number"), ("c", "boolean"), ("d", "null"), ("e", "object"), ("f", "array"),
            ("A ", "number")},
        '{"a": NaN, "b": -Infinity}': {("a", "number"), ("b", "number")},
        '{"a": 1, "a": "x"}': {("a", "string")},
        '{"a": {"x": 1, "x": 2}, "b": 1}': {("a", "object"), ("b", "number")},
        "{}": set(),
        '{"a": 1} tail': None,
        "[1]": None,
        "{'a': 1}": None,
        "": None,
    }
    rows = spark.createDataFrame([(t,) for t in want], "text string")
    got = {r.text: None if r.f is None else {tuple(x) for x in r.f}
           for r in rows.select("text", field_types(F.col("text")).alias("f")).collect()}
    assert got == want


def test_cross_rate_takes_latest_tick_up_to_the_quote(spark):
    at = dt.datetime(2024, 1, 1, 10)
    rows = [(1, "A", "C", at, "8"), (2, "B", "C", at, "2"), (3, "A", "B", at + dt.timedelta(hours=5), "5"),
            (4, "B", "C", at + dt.timedelta(hours=5), "4"), (5, "A", "B", at - dt.timedelta(seconds=1), "5")]
    ticks = spark.createDataFrame(
        [(s, a, b, t, Decimal(p)) for s, a, b, t, p in rows],
        "seq long, from_currency_code string, to_currency_code string, ts timestamp, bid_price decimal(38,18)")
    found = [(r.seq, r.via_currency, r.implied_bid, r.ratio, r.age_seconds) for r in cross_rates(ticks).collect()]
    assert found == [(3, "C", 2.0, 2.5, 5 * 3600)]


def test_open_trade_has_no_exit(spark):
    at = dt.datetime(2024, 1, 1, 10)
    averages = [(2, 1), (2, 1), (1, 1), (1, None), (3, 1)]
    rows = [("AB", at + dt.timedelta(minutes=i), i, Decimal(10 + i), Decimal(20), a, b)
            for i, (a, b) in enumerate(averages)]
    history = spark.createDataFrame(rows, "ticker string, last_refreshed timestamp, seq long, "
                                    "bid_price decimal(38,18), ask_price decimal(38,18), sma_10 int, sma_100 int")
    trades = sorted((r.entry_seq, r.exit_bid, r.growth) for r in crossover_trades(history).collect())
    assert trades == [(0, Decimal(12), 0.6), (4, None, None)]
