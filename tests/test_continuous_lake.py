"""A lake kept current from the stream equals one computed over the whole history."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quoteflow.operators import refresh
from quoteflow.operators.lake import read_lake
from quoteflow.operators.refresh import HISTORY_COLUMNS, HISTORY_SCHEMA
from quoteflow.plans.lake import sma_full_history
from quoteflow.plans.ticks import read_log
from quoteflow.streaming import lake as live


def _rows(df):
    return sorted(map(str, df.select(*HISTORY_COLUMNS).collect()))


@pytest.mark.parametrize("total_every", [2, 100])
def test_order_and_repetition_of_batches_change_nothing(spark, tiny, workdir, monkeypatch, total_every):
    monkeypatch.setattr(live, "TOTAL_EVERY", total_every)
    log = read_log(spark, tiny)
    parts = [log.where(F.pmod(F.xxhash64("seq"), F.lit(4)) == i) for i in range(4)]
    random.Random(1).shuffle(parts)
    paths = [f"{workdir}/{name}" for name in ("ticks", "lake", "quarantine", "counts")]
    for number, part in enumerate(parts):
        live.apply_batch(spark, part, number, *paths)
    live.apply_batch(spark, parts[3], 3, *paths)
    assert _rows(read_lake(spark, paths[1], schema=HISTORY_SCHEMA)) == _rows(sma_full_history(spark, tiny))


def test_batch_that_failed_midway_is_made_good(spark, tiny, workdir, monkeypatch):
    paths = [f"{workdir}/{name}" for name in ("ticks", "lake", "quarantine", "counts")]
    log = read_log(spark, tiny)
    early = F.pmod(F.xxhash64("seq"), F.lit(3)) > 0
    live.apply_batch(spark, log.where(early), 0, *paths)
    with monkeypatch.context() as broken:
        broken.setattr(live, "refresh_lake", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            live.apply_batch(spark, log.where(~early), 1, *paths)
    live.apply_batch(spark, log.where(~early), 1, *paths)
    assert _rows(read_lake(spark, paths[1], schema=HISTORY_SCHEMA)) == _rows(sma_full_history(spark, tiny))


def test_hours_within_reach_of_a_change(spark):
    hours = [("A", h, n, h in (3, 9)) for h, n in enumerate([9, 4, 2, 5, 3, 6, 1, 8, 1, 0])]
    frame = spark.createDataFrame(hours + [("B", 0, 9, False)], "ticker string, hour_start int, n long, changed boolean")
    found = {r.hour_start: r.refresh for r in refresh.hours_to_refresh(frame, reach=9).collect()}
    # Hour 5 has 3 ticks between it and the change, hour 6 has 9; hour 3's first frame reaches into hour 0.
    assert found == {0: False, 1: False, 2: False, 3: True, 4: True, 5: True, 7: False, 8: False, 9: True}


def test_only_partitions_that_differ_are_replaced(spark, tiny, workdir):
    paths = [f"{workdir}/{name}" for name in ("ticks", "lake", "quarantine", "counts")]
    log = read_log(spark, tiny)
    newest = log.orderBy(F.desc("seq")).limit(3).select("seq")
    live.apply_batch(spark, log.join(newest, "seq", "left_anti"), 0, *paths)
    files = lambda: {r[0] for r in spark.read.parquet(paths[1]).select(F.input_file_name()).distinct().collect()}
    before = files()
    live.apply_batch(spark, log.join(newest, "seq", "left_semi"), 1, *paths)
    assert 0 < len(before - files()) < len(before) / 4
