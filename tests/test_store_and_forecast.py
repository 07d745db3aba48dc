"""The tick-store export typing and the bid-direction forecast."""

from __future__ import annotations

import json
from decimal import Decimal

from quoteflow.plans import analytics, ticks
from quoteflow.sources.tables import read_table
from quoteflow.sources.tick_store import infer_records, inferred_schema

import brute


def test_infer_records_matches_python(spark, small):
    got = sorted((r.ticker, r.last_refreshed, r.exchange_rate, r.bid_price, r.ask_price, r.time_zone)
                 for r in ticks.infer_tick_items(spark, small).collect())
    want = []
    for r in read_table(spark, small, "tick_items").collect():
        item = json.loads(r.item, parse_float=Decimal, parse_int=Decimal)
        price = [None if item.get(p) is None else brute.price18(item[p]) for p in brute.PRICES]
        want.append((item.get("ticker"), item.get("last_refreshed"), *price, item.get("time_zone")))
    assert got == sorted(want)


def test_attributes_beyond_the_known_ones_are_inferred(spark, small):
    items = read_table(spark, small, "tick_items").select("item")
    new = ['{"ticker": "AB", "depth": 5, "halted": true, "note": "x"}', '{"depth": 2.5e-1, "note": {"a": 1}}']
    both = items.union(spark.createDataFrame([(t,) for t in new], "item string"))
    schema = inferred_schema(both)
    assert schema.names[-4:] == ["depth", "halted", "note", "source"]
    assert [f.dataType.simpleString() for f in schema][-4:] == ["decimal(38,18)", "boolean", "string", "string"]
    rows = infer_records(both, schema).where("depth is not null").select("depth", "halted", "note").collect()
    assert sorted(map(tuple, rows)) == [(Decimal("0.25"), None, '{"a":1}'), (Decimal(5), True, "x")]
    assert ticks.infer_tick_items(spark, small, all_attributes=True).where("source is not null").count() > 0


def test_forecast_reports_one_row_per_ticker_with_holdout(spark, small):
    out = analytics.bid_trend_forecast(spark, small).collect()
    tickers = {r.ticker for r in ticks.tick_rows(spark, small).select("ticker").distinct().collect()}
    assert {r.ticker for r in out} <= tickers and len(out) == len({r.ticker for r in out})
    assert all(0.0 <= r.p_up <= 1.0 and r.direction in ("up", "down") for r in out)
    first = out[0]
    assert first.holdout_rows > 0 and 0.0 <= first.holdout_accuracy <= 1.0
    assert 0.0 <= first.majority_accuracy <= 1.0
