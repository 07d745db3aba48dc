"""The keyed tick table: last arrival wins, upserts are idempotent, range scans are exact."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


from quoteflow.operators.messages import parse_messages
from quoteflow.operators.ticks import (TICK_TABLE_COLUMNS, build_tick_table, read_ticks,
                                       scan_tick_range, upsert_ticks)
from quoteflow.plans import ticks as jobs
from quoteflow.schemas import LOG_SCHEMA

import brute

T0 = dt.datetime(2024, 1, 1, 10, 0, 1)


def _msg(code, time, bid):
    # Made-up canonical quote messages for the test.
    return ('{"from_currency_code": "%s", "to_currency_code": "USD", "from_currency_name": "n", '
            '"to_currency_name": "d", "exchange_rate": 1, "last_refreshed": "%s", '
            '"time_zone": "UTC", "bid_price": %s, "ask_price": 2}' % (code, time, bid)).encode()


FIXTURE = [  # seq, from code, time, bid
    (1, "BTC", "2024-01-01 10:00:00", 100),
    (2, "ETC", "2024-01-01 10:00:00", 20),
    (3, "BTC", "2024-01-01 10:00:00", 99),
    (4, "BTC", "2024-01-01 06:00:00", 90),
]


def _log(spark, rows):
    return spark.createDataFrame(
        [(s, "k", bytearray(_msg(c, t, b)), T0) for s, c, t, b in rows], LOG_SCHEMA)


def test_last_arrival_wins(spark):
    ticks = {(r.ticker, r.last_refreshed): r
             for r in build_tick_table(parse_messages(_log(spark, FIXTURE))).collect()}
    assert len(ticks) == 3
    assert ticks[("BTCUSD", "2024-01-01 10:00:00")].bid_price == Decimal(99)
    assert ticks[("BTCUSD", "2024-01-01 10:00:00")].seq == 3
    assert ticks[("ETCUSD", "2024-01-01 10:00:00")].bid_price == Decimal(20)
    assert ticks[("BTCUSD", "2024-01-01 06:00:00")].date == dt.date(2024, 1, 1)


def _table(spark, path):
    return sorted(tuple(r) for r in read_ticks(spark, path).select(*TICK_TABLE_COLUMNS).collect())


def test_upsert_is_idempotent_and_batch_independent(spark, workdir):
    rows = FIXTURE + [(5, "BTC", "2024-1-2 3:4:5", 1), (6, "DOGE", "nonsense", 2),
                      (7, "BTC", "2024-01-02 00:00:00", 3)]
    whole = f"{workdir}/whole"
    upsert_ticks(spark, build_tick_table(parse_messages(_log(spark, rows))), whole)
    once = _table(spark, whole)
    upsert_ticks(spark, build_tick_table(parse_messages(_log(spark, rows))), whole)
    assert _table(spark, whole) == once
    split = f"{workdir}/split"
    for part in ([rows[i] for i in (2, 5, 0)], [rows[i] for i in (6, 1, 3, 4)], rows[:2]):
        upsert_ticks(spark, build_tick_table(parse_messages(_log(spark, part))), split)
    assert _table(spark, split) == once
    # The unreadable time keeps a null date partition and survives.
    assert any(r[1] == "nonsense" and r[-1] is None for r in once)


def test_materialize_matches_python(spark, tiny, workdir):
    got = {(r.ticker, r.last_refreshed): r.asDict()
           for r in jobs.materialize_ticks(spark, tiny, f"{workdir}/t").collect()}
    good, _ = brute.parse_log([r.asDict() for r in jobs.read_log(spark, tiny).collect()])
    want = brute.tick_table(good.values())
    assert set(got) == set(want)
    for k, w in want.items():
        for f in ["seq", "bid_price", "ask_price", "exchange_rate", "date", "time_zone"]:
            assert got[k][f] == w[f], (k, f)


def test_materialize_rerun_leaves_table_unchanged(spark, odd, workdir):
    path = f"{workdir}/t"
    first = sorted(tuple(r) for r in jobs.materialize_ticks(spark, odd, path).collect())
    second = sorted(tuple(r) for r in jobs.materialize_ticks(spark, odd, path).collect())
    assert first == second


def test_range_scan_is_text_inclusive(spark, odd, workdir):
    path = jobs.store_tick_table(spark, odd, f"{workdir}/t")
    lo, hi = "2024-03-10 00:00:00", "2024-03-10 12:00:00"
    got = {(r.ticker, r.last_refreshed) for r in scan_tick_range(spark, path, lo, hi).collect()}
    every = read_ticks(spark, path).collect()
    want = {(r.ticker, r.last_refreshed) for r in every if lo <= r.last_refreshed <= hi}
    assert got == want and want


def test_range_scan_prunes_partitions(spark, tiny, workdir):
    path = jobs.store_tick_table(spark, tiny, f"{workdir}/t")
    plan = scan_tick_range(spark, path, "2024-03-10 00:00:00", "2024-03-10 02:00:00") \
        ._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "date" in plan.split("PartitionFilters: [")[1]
    assert "PushedFilters" in plan and "last_refreshed" in plan.split("PushedFilters")[1]


def test_ticks_as_of_uses_only_arrived_messages(spark, tiny):
    as_of = dt.datetime(2024, 3, 10)
    got = {(r.ticker, r.last_refreshed): r.seq for r in jobs.ticks_as_of(spark, tiny, as_of).collect()}
    rows = [r.asDict() for r in jobs.read_log(spark, tiny).collect() if r.arrival_ts <= as_of]
    good, _ = brute.parse_log(rows)
    want = {k: v["seq"] for k, v in brute.tick_table(good.values()).items()}
    assert got == want


def test_keyed_upsert_new_messages_replace_export_rows(spark, tiny, workdir):
    got = {(r.ticker, r.last_refreshed): r for r in jobs.keyed_upsert(spark, tiny, f"{workdir}/u").collect()}
    new = {(r.ticker, r.last_refreshed): r.seq for r in jobs.tick_rows(spark, tiny).collect()}
    export = {(r.ticker, r.last_refreshed) for r in jobs.dedupe_tick_items(spark, tiny).collect()}
    assert set(got) == set(new) | export
    for k, seq in new.items():
        assert got[k].seq == seq
    assert all(got[k].seq is None for k in export - set(new))
