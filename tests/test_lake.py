"""Lake jobs: hourly runs, replays, backfills, warm-up and partition overwrite."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

from quoteflow.functions.timefmt import lookback_bounds
from quoteflow.operators.ticks import read_ticks
from quoteflow.plans import lake as jobs
from quoteflow.plans.analytics import lake_sql
from quoteflow.plans.ticks import store_tick_table

import brute

AS_OF = dt.datetime(2024, 3, 10, 12, 17)


def _python_ticks(spark, path):
    return [r.asDict() for r in read_ticks(spark, path).collect()]


def _key(r):
    return (r["ticker"], r["last_refreshed"])


def test_hourly_etl_matches_python(spark, small, workdir):
    tick_path = store_tick_table(spark, small, f"{workdir}/t")
    got = {(r.ticker, r.last_refreshed): r for r in
           jobs.hourly_lake_etl(spark, small, AS_OF, f"{workdir}/lake", tick_path).collect()}
    lo, hi = lookback_bounds(AS_OF)
    want = {(r["ticker"], r["ts"]): r for r in brute.hourly_window(_python_ticks(spark, tick_path), lo, hi)}
    assert set(got) == set(want) and len(want) > 20
    for k, w in want.items():
        g = got[k]
        assert (g.sma_10, g.sma_30, g.sma_60, g.sma_100) == (w["sma_10"], w["sma_30"], w["sma_60"], w["sma_100"])
        assert g.hour == k[1].strftime("%H") and g.date == k[1].date()


def test_empty_window_writes_nothing(spark, tiny, workdir):
    out = jobs.hourly_lake_etl(spark, tiny, dt.datetime(2020, 1, 1, 5, 17), f"{workdir}/lake")
    assert out.count() == 0


def test_replay_keeps_last_writer_per_partition(spark, small, workdir):
    tick_path = store_tick_table(spark, small, f"{workdir}/t")
    first, last = dt.datetime(2024, 3, 10, 8), dt.datetime(2024, 3, 10, 11)
    lake = {(r.ticker, r.last_refreshed): r for r in jobs.hourly_lake_replay(
        spark, small, first, last, f"{workdir}/lake", tick_path).collect()}
    ticks = _python_ticks(spark, tick_path)
    want = {}
    for as_of in jobs.replay_hours(first, last):
        lo, hi = lookback_bounds(as_of)
        run = brute.hourly_window(ticks, lo, hi)
        hours = {(r["ticker"], r["ts"].replace(minute=0, second=0)) for r in run}
        want = {k: v for k, v in want.items() if (k[0], k[1].replace(minute=0, second=0)) not in hours}
        want.update({(r["ticker"], r["ts"]): r for r in run})
    assert set(lake) == set(want)
    for k, w in want.items():
        assert (lake[k].sma_10, lake[k].sma_100) == (w["sma_10"], w["sma_100"])


def test_partition_overwrite_keeps_other_partitions(spark, small, workdir):
    a, b = dt.datetime(2024, 3, 10, 11, 17), dt.datetime(2024, 3, 10, 12, 17)
    tick_path = store_tick_table(spark, small, f"{workdir}/t")
    ticks = _python_ticks(spark, tick_path)
    run_a = brute.hourly_window(ticks, *lookback_bounds(a))
    run_b = brute.hourly_window(ticks, *lookback_bounds(b))
    b_parts = {(r["ticker"], r["ts"].date(), r["ts"].hour) for r in run_b}
    want = {(r["ticker"], r["ts"]): r["sma_10"] for r in run_b}
    want.update({(r["ticker"], r["ts"]): r["sma_10"] for r in run_a
                 if (r["ticker"], r["ts"].date(), r["ts"].hour) not in b_parts})
    got = {(r.ticker, r.last_refreshed): r.sma_10 for r in
           jobs.partition_overwrite(spark, small, a, b, f"{workdir}/lake").collect()}
    assert got == want


def test_backfill_is_half_open(spark, small, workdir):
    lo, hi = dt.datetime(2024, 3, 9, 22), dt.datetime(2024, 3, 10, 2)
    got = jobs.lake_backfill(spark, small, lo, hi, f"{workdir}/lake").collect()
    assert got and all(lo <= r.last_refreshed < hi for r in got)
    tick_path = store_tick_table(spark, small, f"{workdir}/t")
    rows = [dict(t, ts=brute.quote_time(t["last_refreshed"])) for t in _python_ticks(spark, tick_path)]
    rows = [r for r in rows if r["ts"] is not None and lo <= r["ts"] < hi]
    want = {(r["ticker"], r["seq"]): r["sma_60"] for r in brute.sma_rows(rows)}
    seqs = {(r["ticker"], r["ts"]): r["seq"] for r in rows}
    assert {(r.ticker, seqs[(r.ticker, r.last_refreshed)]): r.sma_60 for r in got} == want


def test_backfill_of_a_new_lake_is_not_read_back(spark, tiny, workdir):
    tick_path = store_tick_table(spark, tiny, f"{workdir}/t")
    lo, hi = dt.datetime(2024, 3, 9), dt.datetime(2024, 3, 11)
    new = jobs.lake_backfill(spark, tiny, lo, hi, tick_path=tick_path)
    stored = jobs.lake_backfill(spark, tiny, lo, hi, f"{workdir}/lake", tick_path)
    assert new.columns == stored.columns and not new.inputFiles()
    rows = sorted(new.collect(), key=_key)
    assert rows and rows == sorted(stored.collect(), key=_key)


def test_sql_sees_every_readable_tick_in_the_lake(spark, tiny, workdir):
    found = {r.ticker: r.lake_rows for r in lake_sql(spark, tiny, work_path=f"{workdir}/sql").collect()}
    ticks = _python_ticks(spark, f"{workdir}/sql/ticks")
    readable = Counter(t["ticker"] for t in ticks if brute.quote_time(t["last_refreshed"]))
    assert found == {t["ticker"]: readable[t["ticker"]] for t in ticks}


def test_reports_cover_the_lake_that_a_replay_leaves(spark, small, workdir):
    first, last = dt.datetime(2024, 3, 10, 6), dt.datetime(2024, 3, 10, 11)
    tick_path = store_tick_table(spark, small, f"{workdir}/t")
    replay = jobs.hourly_lake_replay(spark, small, first, last, f"{workdir}/lake", tick_path).collect()
    assert len(replay) > 20
    assert sorted(jobs.replayed_lake(spark, small, first, last, tick_path).collect(), key=_key) == sorted(replay, key=_key)


def test_reports_and_backfill_cover_all_hours_by_default(spark, tiny, workdir):
    tick_path = store_tick_table(spark, tiny, f"{workdir}/t")
    times = {(t["ticker"], brute.quote_time(t["last_refreshed"])) for t in _python_ticks(spark, tick_path)}
    times = {(ticker, ts) for ticker, ts in times if ts}
    filled = jobs.lake_backfill(spark, tiny, lake_path=f"{workdir}/lake", tick_path=tick_path)
    assert {(r.ticker, r.last_refreshed) for r in filled.collect()} == times
    assert {r.ticker for r in jobs.lake_latest_averages(spark, tiny).collect()} == {ticker for ticker, _ in times}
    assert min(r.first_ts for r in jobs.lake_partition_stats(spark, tiny).collect()) == min(ts for _, ts in times)


def test_warmup_equals_full_history(spark, small, workdir):
    tick_path = store_tick_table(spark, small, f"{workdir}/t")
    warm = {(r.ticker, r.last_refreshed): r for r in
            jobs.sma_with_warmup(spark, small, AS_OF, f"{workdir}/lake", tick_path).collect()}
    full = {(r.ticker, r.last_refreshed): r for r in
            jobs.sma_full_history(spark, small, f"{workdir}/full", tick_path).collect()}
    assert warm
    for k, r in warm.items():
        f = full[k]
        assert (r.sma_10, r.sma_30, r.sma_60, r.sma_100) == (f.sma_10, f.sma_30, f.sma_60, f.sma_100)


def test_full_history_matches_python(spark, tiny, workdir):
    tick_path = store_tick_table(spark, tiny, f"{workdir}/t")
    got = {(r.ticker, r.seq): r.sma_100 for r in
           jobs.sma_full_history(spark, tiny, f"{workdir}/full", tick_path).collect()}
    rows = [dict(t, ts=brute.quote_time(t["last_refreshed"])) for t in _python_ticks(spark, tick_path)]
    want = {(r["ticker"], r["seq"]): r["sma_100"] for r in brute.sma_rows([r for r in rows if r["ts"]])}
    assert got == want


def test_partitions_of_rare_tickers_are_dealt_to_all_write_tasks(spark, workdir):
    hot = [("M", f"{hour:02}", second) for hour in range(20) for second in range(200)]
    rare = [(f"rare{i}", "07", 0) for i in range(100)]
    rows = spark.createDataFrame(hot + rare, "ticker string, hour string, second int").selectExpr(
        "ticker", "date'2024-01-01' AS date", "hour", "timestamp_seconds(second) AS last_refreshed")
    jobs.write_history(rows, f"{workdir}/lake")
    files = [f.name for f in Path(workdir).glob("lake/**/*.parquet")]
    by_task = Counter(name.split("-")[1] for name in files)
    assert len(files) == 120 and max(by_task.values()) <= 60
