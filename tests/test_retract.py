"""Withdrawing a source equals a history that never had it."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from quoteflow.operators.ticks import TICK_TABLE_COLUMNS, read_ticks
from quoteflow.plans.lake import sma_full_history
from quoteflow.plans.retract import retract_source
from quoteflow.plans.ticks import read_log, store_tick_table


def _rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def _source(value: bytes):
    try:
        found = json.loads(bytes(value))
        return found.get("source") if isinstance(found, dict) else None
    except ValueError:
        return None


def test_lake_and_ticks_after_a_withdrawal(spark, tiny, workdir):
    ticks, lake, report = f"{workdir}/ticks", f"{workdir}/lake", f"{workdir}/report"
    store_tick_table(spark, tiny, ticks)
    sma_full_history(spark, tiny, lake, ticks)
    got = _rows(retract_source(spark, tiny, "backup-feed", ticks, lake, report))
    log = read_log(spark, tiny)
    faulty = {r.seq for r in log.collect() if _source(r.value) == "backup-feed"}
    assert faulty
    clean = f"{workdir}/clean"
    log.join(spark.createDataFrame([(s,) for s in faulty], "seq long"), "seq", "left_anti").write.parquet(
        f"{clean}/quote_log.parquet")
    assert got == _rows(sma_full_history(spark, clean))
    want = read_ticks(spark, store_tick_table(spark, clean)).select(*TICK_TABLE_COLUMNS)
    assert _rows(read_ticks(spark, ticks).select(*TICK_TABLE_COLUMNS)) == _rows(want)
    told = spark.read.parquet(report)
    assert {r.seq for r in told.collect()} <= faulty and told.where(F.col("held_by").isin(list(faulty))).count() == 0
    assert _rows(retract_source(spark, tiny, "backup-feed", ticks, lake, report)) == got
