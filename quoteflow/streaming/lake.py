"""The lake kept current straight from the quote stream.

Each micro-batch upserts its ticks and then corrects the lake where their
averages reach (see ``operators.refresh``), so late and revised ticks need no
hourly run and no backfill.

Beside the checkpoint lies a count of new ticks per hour and batch.  It tells
how far a change reaches without reading the history, and it is written before
the tick table changes, so a batch that runs again after a failure still knows
what it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteflow.operators.joins import touched_partitions
from quoteflow.operators.messages import split_messages
from quoteflow.operators.refresh import refresh_lake, with_hour
from quoteflow.operators.ticks import (TICK_KEY, TICK_PARTITIONS, build_tick_table, read_ticks, tick_layout,
                                       upsert_ticks)
from quoteflow.session import stage
from quoteflow.sources.log import is_complete
from quoteflow.streaming.consumers import add_to_quarantine
from quoteflow.streaming.sources import AVAILABLE_NOW, log_stream

COUNTS_SCHEMA = "ticker string, hour_start timestamp, added long, changed boolean, batch long"
TOTAL_EVERY = 100  # batches after which the counts so far are summed up, so that few files are read


def changed_hours(spark: SparkSession, ticks: DataFrame, tick_path: str) -> DataFrame:
    """Hours in which ``ticks`` add or replace rows of the stored table, with the number ``added``."""
    touched = touched_partitions(tick_layout(ticks), TICK_PARTITIONS)
    held = read_ticks(spark, tick_path, missing_ok=True).where(touched if touched is not None else F.lit(False))
    old = held.select(*TICK_KEY, F.col("seq").alias("old_seq"), F.lit(True).alias("held"))
    new = ticks.join(old, TICK_KEY, "left").where("held is null or old_seq is null or old_seq < seq")
    return with_hour(new).groupBy("ticker", "hour_start").agg(
        F.count_if(F.col("held").isNull()).alias("added"), F.lit(True).alias("changed"))


def hour_counts(spark: SparkSession, counts_path: str, batch_id: int) -> DataFrame:
    """Ticks in every hour after a batch, and whether that batch ``changed`` the hour."""
    last_total = (batch_id + 1) // TOTAL_EVERY * TOTAL_EVERY - 1
    rows = spark.read.schema(COUNTS_SCHEMA).parquet(counts_path)
    return (rows.where(F.col("batch").between(last_total, batch_id)).groupBy("ticker", "hour_start")
            .agg(F.sum("added").alias("n"),
                 F.max(F.col("changed") & (F.col("batch") == batch_id)).alias("changed")))


def apply_batch(spark: SparkSession, messages: DataFrame, batch_id: int, tick_path: str, lake_path: str,
                quarantine_path: str, counts_path: str) -> None:
    """Take one micro-batch into the tick table and the lake; applying it again changes nothing."""
    good, bad = split_messages(messages, dedupe=False)
    add_to_quarantine(spark, bad, quarantine_path)
    ticks = stage(build_tick_table(good))
    counts = f"{counts_path}/batch={batch_id}"
    if not is_complete(spark, counts):
        found = changed_hours(spark, ticks, tick_path)
        if (batch_id + 1) % TOTAL_EVERY == 0:
            before = hour_counts(spark, counts_path, batch_id - 1)
            found = found.unionByName(before.select("ticker", "hour_start", F.col("n").alias("added"),
                                                    F.lit(False).alias("changed")))
        found.repartition(1).write.mode("overwrite").parquet(counts)
    upsert_ticks(spark, ticks, tick_path)
    hours = hour_counts(spark, counts_path, batch_id)
    own = stage(hours.where("changed").select("ticker").distinct())
    refresh_lake(spark, read_ticks(spark, tick_path, missing_ok=True), hours.join(own, "ticker", "left_semi"), lake_path)


def start_continuous_lake(spark: SparkSession, archive_path: str | None, tick_path: str, lake_path: str,
                          quarantine_path: str, checkpoint: str, trigger: dict | None = None,
                          source: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the tick table and the lake current from the log's oldest record on.

    ``source`` (format and options) names another stream than the archive.
    Single writer only: Parquet partitions are swapped, not merged.
    """
    stream = log_stream(spark, archive_path, max_files_per_trigger, **(source or {}))

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, batch_id, tick_path, lake_path, quarantine_path, f"{checkpoint}-hours")

    return (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())
