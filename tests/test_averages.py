"""Moving averages: golden values, the N+1-row frame, and the block-split windows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from quoteflow.operators.averages import add_moving_averages, running_sums_fit
from quoteflow.operators.lake import read_lake, to_lake_rows, write_lake
from quoteflow.operators.series import number_series, rolling_over_series
from quoteflow.operators.ticks import TICK_TABLE_COLUMNS, tick_text_range
from quoteflow.schemas import TICK_SCHEMA

import brute

START = dt.datetime(2024, 1, 1, 22, 0, 0)


def _ticks(spark, n=241):
    """One made-up ticker, one tick a minute from 22:00, bid i + 1."""
    rows = []
    for i in range(n):
        t = START + dt.timedelta(minutes=i)
        rows.append(("BTCUSD", t.strftime("%Y-%m-%d %H:%M:%S"), "BTC", "Bitcoin", "USD", "Dollar", "UTC",
                     Decimal(i + 1), Decimal(i + 1), Decimal(i + 1), i, t.date()))
    return spark.createDataFrame(rows, TICK_SCHEMA)


def _run(spark, ticks, lo, hi):
    rows = to_lake_rows(tick_text_range(ticks, lo, hi).select(*TICK_TABLE_COLUMNS))
    return {r.last_refreshed: r for r in rows.collect()}


def _at(i):
    return START + dt.timedelta(minutes=i)


def test_golden_hourly_runs(spark, workdir):
    ticks = _ticks(spark)
    a = _run(spark, ticks, "2024-01-01 22:00:00", "2024-01-02 00:00:00")
    assert len(a) == 121
    expect_a = {0: (1, 1, 1, 1), 10: (6, 6, 6, 6), 11: (7, 6.5, 6.5, 6.5), 60: (56, 46, 31, 31),
                119: (115, 105, 90, 70), 120: (116, 106, 91, 71)}
    for i, want in expect_a.items():
        r = a[_at(i)]
        assert (r.sma_10, r.sma_30, r.sma_60, r.sma_100) == tuple(Decimal(str(w)) for w in want), i
    b = _run(spark, ticks, "2024-01-01 23:00:00", "2024-01-02 01:00:00")
    assert (b[_at(60)].sma_10, b[_at(60)].sma_100) == (Decimal(61), Decimal(61))
    assert (b[_at(119)].sma_60, b[_at(119)].sma_100) == (Decimal("90.5"), Decimal("90.5"))
    # Two runs into one lake: run B replaces hours 23 and 00 and adds 01.
    lake = f"{workdir}/lake"
    write_lake(to_lake_rows(tick_text_range(ticks, "2024-01-01 22:00:00", "2024-01-02 00:00:00")
                            .select(*TICK_TABLE_COLUMNS)), lake)
    write_lake(to_lake_rows(tick_text_range(ticks, "2024-01-01 23:00:00", "2024-01-02 01:00:00")
                            .select(*TICK_TABLE_COLUMNS)), lake)
    stored = read_lake(spark, lake)
    assert stored.count() == 181
    counts = {r.hour: r["count"] for r in stored.groupBy("hour").count().collect()}
    assert counts == {"22": 60, "23": 60, "00": 60, "01": 1}
    assert stored.schema["hour"].dataType.simpleString() == "string"
    assert stored.where(F.col("last_refreshed") == _at(60)).first().sma_10 == Decimal(61)


def _random_series(spark, seed, n_keys=3, n=400):
    rnd = random.Random(seed)
    rows = []
    for k in range(n_keys):
        t = dt.datetime(2024, 1, 1)
        for i in range(rnd.randint(1, n)):
            # Sparse and dense stretches, repeated instants, some null values.
            t += dt.timedelta(seconds=rnd.choice([0, 1, 5, 60, 3600, 7200 * 5]))
            v = None if rnd.random() < 0.1 else Decimal(rnd.randint(0, 10 ** 6)).scaleb(-4)
            rows.append((f"K{k}", t, i, v))
    return spark.createDataFrame(rows, "key string, ts timestamp, seq long, v decimal(38,18)")


def test_block_windows_match_plain_window(spark):
    df = _random_series(spark, 7)
    periods = {"s0": 0, "s3": 3, "s10": 10, "s100": 100}
    w = Window.partitionBy("key").orderBy("ts", "seq")
    plain = df.withColumns({n: F.avg("v").over(w.rowsBetween(-p, 0)) for n, p in periods.items()})
    plain = plain.withColumn("position", F.row_number().over(w))
    want = sorted(tuple(r) for r in plain.collect())
    for bucket_seconds, block_rows in [(60, 1), (3600, 7), (86400, 50), (600, 100_000)]:
        numbered = number_series(df, ["key"], [F.col("ts"), F.col("seq")], "ts",
                                 bucket_seconds=bucket_seconds)
        got = rolling_over_series(
            numbered, ["key"], "position", max(periods.values()),
            lambda win: {n: F.avg("v").over(win.rowsBetween(-p, 0)) for n, p in periods.items()},
            block_rows=block_rows)
        got = sorted(tuple(r) for r in got.select(*plain.columns).collect())
        assert got == want, (bucket_seconds, block_rows)


def test_exact_n_frames(spark):
    df = _random_series(spark, 3, n_keys=2, n=150).withColumnRenamed("key", "ticker") \
        .withColumnRenamed("v", "bid_price")
    got = add_moving_averages(df, "bid_price", {"sma_10": 10, "sma_100": 100}, ["ticker"], "ts",
                              exact_n=True, block_rows=16)
    rows = [r.asDict() for r in df.collect()]
    want = {(r["ticker"], r["seq"]): r for r in brute.sma_rows(rows, periods=(10, 100), exact_n=True)}
    for r in got.collect():
        w = want[(r.ticker, r.seq)]
        assert (r.sma_10, r.sma_100) == (w["sma_10"], w["sma_100"])


def test_sma_plan_has_no_python(spark):
    df = _random_series(spark, 1).withColumnRenamed("key", "ticker").withColumnRenamed("v", "bid_price")
    out = add_moving_averages(df, "bid_price", {"sma_10": 10}, ["ticker"], "ts")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_running_sums_give_the_same_averages(spark):
    draw = random.Random(11)
    rows = [("AB"[i % 7 == 0], dt.datetime(2024, 1, 1) + dt.timedelta(seconds=40 * i), i,
             None if i % 11 == 0 or 300 < i < 420 else Decimal(draw.randrange(1, 10 ** 29)).scaleb(-18)) for i in range(900)]
    ticks = spark.createDataFrame(rows, "ticker string, ts timestamp, seq long, bid_price decimal(38,18)")
    periods = {"sma_1": 1, "sma_10": 10, "sma_100": 100}
    assert running_sums_fit(ticks, "bid_price", periods)
    for exact_n in (False, True):
        both = [sorted(add_moving_averages(ticks, "bid_price", periods, ["ticker"], "ts", "seq", exact_n=exact_n,
                                           block_rows=150, running_sums=fast).collect(), key=lambda r: r.seq)
                for fast in (False, True)]
        assert both[0] == both[1]
    large = ticks.withColumn("bid_price", F.lit(Decimal(10) ** 12).cast("decimal(38,18)"))
    assert not running_sums_fit(large, "bid_price", periods)
