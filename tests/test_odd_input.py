"""Messages and replies that are almost right, times that sort wrongly, and prices too large to average."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quoteflow.operators.averages import add_moving_averages
from quoteflow.operators.messages import parse_messages, quarantine_messages, stream_table_rows
from quoteflow.operators.reports import spread_stats
from quoteflow.plans.lake import hourly_lake_etl, sma_with_warmup
from quoteflow.plans.ticks import store_tick_table

GOOD = '{"from_currency_code": "BTC", "to_currency_code": "USD", "bid_price": 1.5, "last_refreshed": "%s"}'
ONE = GOOD % "2024-10-15 07:00:00"


def log_of(spark, texts):
    start = dt.datetime(2024, 10, 15)
    rows = [(i, "k", bytearray(t.encode()), start + dt.timedelta(seconds=i)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "seq long, key string, value binary, arrival_ts timestamp")


def test_only_one_strict_json_object_is_a_message(spark):
    # Invented messages, most of them broken on purpose.
    cases = {
        ONE: None, f" {ONE}\n": None, ONE.replace("BTC", "it's {"): None,
        ONE.replace("{", '{"more": {"bid_price": "1", "a": {"b": {}}}, '): None,
        f"{ONE} trailing": "not_json", ONE + ONE: "not_json", f"{ONE},{ONE}": "not_json", f"[{ONE}]": "not_json",
        ONE.replace('"', "'"): "not_json", ONE.replace('"BTC"', "5"): "missing_code",
        ONE.replace('"BTC"', '{"a": 1}'): "missing_code", ONE.replace("1.5", '"1.5"'): "bad_price",
        ONE.replace("1.5", '"1,234.5"'): "bad_price", ONE.replace("1.5", "NaN"): "bad_price",
    }
    log = log_of(spark, cases)
    found = {r.seq: r.reason for r in quarantine_messages(log).collect()}
    found |= {r.seq: None for r in parse_messages(log).collect()}
    assert [found[i] for i in range(len(cases))] == list(cases.values())
    objects = {r.seq for r in stream_table_rows(log).collect()}
    assert objects == {i for i, reason in enumerate(cases.values()) if reason != "not_json"}


@pytest.mark.parametrize("job", [hourly_lake_etl, sma_with_warmup])
@pytest.mark.parametrize("stored", [True, False])
def test_midnight_run_leaves_earlier_hours_alone(spark, workdir, job, stored):
    hour = [GOOD % f"2024-10-15 07:{m:02}:00" for m in range(60)]
    log = log_of(spark, [*hour, GOOD % "2024-10-15 7:04:05", GOOD % "2024-10-15 23:30:00"])
    log.write.parquet(f"{workdir}/quote_log.parquet")
    ticks, lake = store_tick_table(spark, workdir, f"{workdir}/ticks") if stored else None, f"{workdir}/lake"
    job(spark, workdir, "2024-10-15 08:17:00", lake, ticks)
    before = spark.read.parquet(lake).collect()
    night = job(spark, workdir, "2024-10-16 00:17:00", lake, ticks)
    assert [r.hour for r in night.select(F.col("hour").cast("string")).collect()] == ["23"]
    assert sorted(spark.read.parquet(lake).where("hour < '23'").collect()) == sorted(before) and len(before) == 60


def test_prices_too_large_to_average_give_null(spark):
    rows = [("A", i, f"2024-10-15 07:00:0{i}", p, "2") for i, p in enumerate(["1", "100000000000000000", "3"])]
    rows += [("B", 9, "2024-10-15 07:00:00", "50000000000000000000", "2"), ("C", 9, "2024-10-15 07:00:00", "1", "2")]
    ticks = spark.createDataFrame(rows, "ticker string, seq long, last_refreshed string, bid string, ask string").select(
        "ticker", "seq", F.to_timestamp("last_refreshed").alias("ts"), F.lit(dt.date(2024, 10, 15)).alias("date"),
        F.col("bid").try_cast("decimal(38,18)").alias("bid_price"), F.col("ask").cast("decimal(38,18)").alias("ask_price"))
    averages = {(r.ticker, r.seq): r.sma for r in add_moving_averages(ticks, "bid_price", {"sma": 1}, ["ticker"], "ts").collect()}
    assert averages["A", 0] == 1 and averages["C", 9] == 1
    assert averages["A", 1] is None and averages["B", 9] is None
    assert {r.ticker: r.avg_spread for r in spread_stats(ticks).collect()}["C"] == 1
