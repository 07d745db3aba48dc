"""Withdrawing the quotes of a faulty source from the tick table and the lake."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions.codec import utf8_text
from quoteflow.operators.joins import touched_partitions
from quoteflow.operators.lake import read_lake
from quoteflow.operators.messages import decode_log
from quoteflow.operators.refresh import HISTORY_SCHEMA, empty_partitions, refresh_lake, with_hour
from quoteflow.operators.ticks import (STORED_TICK_SCHEMA, TICK_KEY, TICK_PARTITIONS, TICK_TABLE_COLUMNS,
                                       build_tick_table, read_ticks, tick_layout, write_ticks)
from quoteflow.plans.lake import sma_full_history
from quoteflow.plans.ticks import read_log, store_tick_table
from quoteflow.session import ensure_utc, scratch_path, stage


def comes_from(value: Column | str, source: str) -> Column:
    """Whether a message has a top-level text field ``source`` with exactly this value."""
    field = F.try_variant_get(F.try_parse_json(utf8_text(value)), "$.source", "variant")
    return F.coalesce((F.schema_of_variant(field) == "STRING")
                      & (F.try_variant_get(field, "$", "string") == F.lit(source)), F.lit(False))


def withdraw(spark: SparkSession, log: DataFrame, source: str, tick_path: str, lake_path: str, report_path: str) -> None:
    """Take a source's messages out of both tables; the log itself stays as it is.

    A key that a withdrawn message holds goes back to its remaining message with
    the highest seq, or vanishes.  ``report_path`` lists every withdrawn seq with
    the one that holds its key now.  Withdrawing again changes nothing.
    """
    decoded = decode_log(log, dedupe=False).where("reason is null")
    messages = stage(decoded.withColumn("faulty", comes_from("value", source)).drop("value"))
    faulty = messages.where("faulty").select("seq", *TICK_KEY).distinct()
    held = read_ticks(spark, tick_path)
    lost = stage(tick_layout(held.join(faulty.select("seq"), "seq", "left_semi").select(*TICK_TABLE_COLUMNS)))
    good = messages.where("not faulty")
    back = stage(build_tick_table(good.join(lost.select(*TICK_KEY), TICK_KEY, "left_semi")))
    touched = touched_partitions(lost, TICK_PARTITIONS)
    if touched is not None:
        rest = stage(tick_layout(held.where(touched).join(lost.select(*TICK_KEY), TICK_KEY, "left_anti")
                                 .select(*TICK_TABLE_COLUMNS).unionByName(back)))
        write_ticks(rest.select(*TICK_TABLE_COLUMNS), tick_path)
        emptied = lost.select(*TICK_PARTITIONS).distinct().exceptAll(rest.select(*TICK_PARTITIONS).distinct())
        empty_partitions(emptied, tick_path, STORED_TICK_SCHEMA, TICK_PARTITIONS)
    ticks = read_ticks(spark, tick_path)
    # Hours are compared with the lake, so that a run that failed midway is made good by the next.
    hours = with_hour(ticks).select("ticker", "hour_start", F.lit(1).alias("n"), F.lit(False).alias("changed"))
    changed = with_hour(faulty).select("ticker", "hour_start", F.lit(0).alias("n"), F.lit(True).alias("changed"))
    counted = hours.join(changed.select("ticker").distinct(), "ticker", "left_semi").union(changed).groupBy(
        "ticker", "hour_start").agg(F.sum("n").alias("n"), F.max("changed").alias("changed"))
    refresh_lake(spark, ticks, counted, lake_path)
    (faulty.join(ticks.select(*TICK_KEY, F.col("seq").alias("held_by")), TICK_KEY, "left")
     .select("seq", *TICK_KEY, "held_by").write.mode("overwrite").parquet(report_path))


def retract_source(spark: SparkSession, tables_dir: str, source: str = "backup-feed", tick_path: str | None = None,
                   lake_path: str | None = None, report_path: str | None = None) -> DataFrame:
    """The lake, with seq, after all quotes of ``source`` were withdrawn from it and from the tick table.

    Without paths, both tables are first built from the quote log, faulty quotes included.
    """
    ensure_utc(spark)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    tick_path = tick_path or store_tick_table(spark, tables_dir)
    if lake_path is None:
        lake_path = scratch_path(spark, "lake")
        sma_full_history(spark, tables_dir, lake_path, tick_path)
    withdraw(spark, read_log(spark, tables_dir), source, tick_path, lake_path, report_path or f"{lake_path}-withdrawn")
    return read_lake(spark, lake_path, schema=HISTORY_SCHEMA)
