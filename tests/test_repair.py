"""The lake that hourly runs leave, its drift from the final ticks, and its repair."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quoteflow.operators.lake import read_lake
from quoteflow.operators.messages import parse_messages
from quoteflow.operators.ticks import build_tick_table, write_ticks
from quoteflow.plans import repair
from quoteflow.plans.lake import hourly_window_rows, run_hourly
from quoteflow.plans.ticks import read_log


def _rows(df):
    return sorted(map(str, df.collect()))


def test_settled_lake_equals_hourly_runs(spark, small, workdir):
    messages = parse_messages(read_log(spark, small), dedupe=False).cache()
    for hour in (dt.datetime(2024, 3, 9, 22), dt.datetime(2024, 3, 10, 9)):
        as_of = hour + dt.timedelta(hours=2, minutes=17)
        tick_path, lake_path = f"{workdir}/t{hour:%H}", f"{workdir}/l{hour:%H}"
        write_ticks(build_tick_table(messages.where(F.col("arrival_ts") <= F.lit(as_of))), tick_path)
        run_hourly(hourly_window_rows(spark, tick_path, as_of), lake_path)
        part = (F.col("date") == F.lit(hour.date())) & (F.col("hour") == f"{hour:%H}")
        want = _rows(read_lake(spark, lake_path).where(part))
        assert want and _rows(repair.settled_lake_rows(messages).where(part)) == want


def test_repair_replaces_the_listed_partitions_and_settles(spark, tiny, workdir):
    messages = parse_messages(read_log(spark, tiny), dedupe=False).cache()
    before = repair.settled_lake_rows(messages)
    listed = repair.lake_vs_ticks_drift(spark, tiny)
    assert listed.count() > 0
    repair.write_lake(before, f"{workdir}/lake")
    repaired = repair.lake_repair(spark, tiny, f"{workdir}/lake", f"{workdir}/report")
    assert _rows(spark.read.parquet(f"{workdir}/report").select(listed.columns)) == _rows(listed)
    keys = ["ticker", "date", "hour"]
    assert _rows(repaired.join(listed, keys, "left_anti")) == _rows(before.join(listed, keys, "left_anti"))
    assert repair.lake_vs_ticks_drift(spark, tiny, f"{workdir}/lake").count() == 0
    once = _rows(repaired)
    assert _rows(repair.lake_repair(spark, tiny, f"{workdir}/lake", f"{workdir}/report")) == once


def test_drift_counts_missing_and_changed_bids(spark):
    ticks = spark.createDataFrame(
        [("AB", "2024-03-05 07:00:00", 1.0), ("AB", "2024-03-05 07:01:00", 2.0), ("AB", "2024-3-5 7:02:00", None),
         ("AB", "2024-03-05 07:03:00", None), ("AB", "soon", 9.0), ("CD", "2024-03-05 08:00:00", 1.0)],
        "ticker string, last_refreshed string, bid_price double")
    lake = spark.createDataFrame(
        [("AB", dt.datetime(2024, 3, 5, 7, 0), 1.5), ("AB", dt.datetime(2024, 3, 5, 7, 2), None),
         ("AB", dt.datetime(2024, 3, 5, 7, 3), 4.0), ("CD", dt.datetime(2024, 3, 5, 8), 1.0)],
        "ticker string, last_refreshed timestamp, bid_price double")
    assert [tuple(r) for r in repair.lake_drift(lake, ticks).collect()] == [
        ("AB", dt.date(2024, 3, 5), "07", 4, 1, 2)]
