"""Correcting a lake after some of its ticks changed, without computing it anew.

A new, revised or withdrawn tick changes the averages of the next ``REACH``
ticks of its ticker and no others, in whatever hour they lie.  How many ticks
each hour holds tells which hours those are, and how far back the averages'
own frames reach; only the ticks of these hours are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.operators.averages import add_moving_averages, lake_sma_periods
from quoteflow.operators.joins import touched_partitions
from quoteflow.operators.lake import add_partition_columns, read_lake, with_quote_timestamp, write_lake
from quoteflow.schemas import LAKE_COLUMNS, LAKE_PARTITIONS, LAKE_SCHEMA, LAKE_SMA_PERIODS
from quoteflow.session import stage

REACH = max(LAKE_SMA_PERIODS)
# The lake's rows with the seq of their message.
HISTORY_COLUMNS = LAKE_COLUMNS + ["seq"]
HISTORY_SCHEMA = T.StructType([*LAKE_SCHEMA.fields, T.StructField("seq", T.LongType())])


def with_hour(ticks: DataFrame) -> DataFrame:
    """Ticks with a readable time: ``last_refreshed`` as a timestamp, and ``hour_start``."""
    timed = with_quote_timestamp(ticks).where(F.col("last_refreshed").isNotNull())
    return timed.withColumn("hour_start", F.date_trunc("hour", "last_refreshed"))


def hours_to_refresh(hours: DataFrame, reach: int = REACH) -> DataFrame:
    """The hours whose ticks are needed, with ``refresh`` where averages may have changed.

    ``hours`` has ticker, hour_start, n (ticks it holds now) and ``changed``.
    """
    before = Window.partitionBy("ticker").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("ticker").orderBy("hour_start").rowsBetween(0, Window.unboundedFollowing)
    placed = hours.withColumn("end", F.sum("n").over(before)).withColumn("start", F.col("end") - F.col("n"))
    changed_end = F.max(F.when(F.col("changed"), F.col("end"))).over(before)
    marked = placed.withColumn("refresh", F.col("changed") | F.coalesce(F.col("start") - changed_end < reach, F.lit(False)))
    refresh_start = F.min(F.when(F.col("refresh"), F.col("start"))).over(after)
    return (marked.withColumn("gap", refresh_start - F.col("end"))
            .where(F.col("refresh") | (F.col("gap") < reach)).select("ticker", "hour_start", "refresh"))


def refreshed_rows(ticks: DataFrame, needed: DataFrame) -> DataFrame:
    """Lake rows of all hours marked ``refresh``; ``ticks`` is partitioned by date."""
    dates = touched_partitions(needed.select(F.to_date("hour_start").alias("date")), ["date"])
    near = with_hour(ticks.where(dates if dates is not None else F.lit(False))).join(needed, ["ticker", "hour_start"])
    averaged = add_moving_averages(near, "bid_price", lake_sma_periods(), ["ticker"], "last_refreshed", "seq")
    return add_partition_columns(averaged.where("refresh")).select(*HISTORY_COLUMNS)


def _fingerprints(rows: DataFrame, name: str) -> DataFrame:
    """Per partition, a number that tells its rows from any others."""
    values = F.xxhash64(*[F.col(c) for c in HISTORY_COLUMNS]).cast("decimal(38,0)")
    return rows.groupBy(*LAKE_PARTITIONS).agg(F.struct(F.count("*"), F.sum(values)).alias(name))


def refresh_lake(spark: SparkSession, ticks: DataFrame, hours: DataFrame, lake_path: str) -> None:
    """Bring the lake up to the ticks, replacing only partitions whose rows differ.

    ``hours`` is as in ``hours_to_refresh``.  Running it again changes nothing.
    A partition that lost all its ticks is left without rows.
    """
    needed = stage(hours_to_refresh(hours))
    fresh = stage(refreshed_rows(ticks, needed))
    partitions = add_partition_columns(needed.where("refresh"), "hour_start").select(*LAKE_PARTITIONS)
    touched = touched_partitions(partitions, LAKE_PARTITIONS)
    if touched is None:
        return
    held = read_lake(spark, lake_path, missing_ok=True, schema=HISTORY_SCHEMA).where(touched)
    both = _fingerprints(fresh, "new").join(
        _fingerprints(held.join(partitions, LAKE_PARTITIONS, "left_semi"), "old"), LAKE_PARTITIONS, "full")
    differing = stage(both.where(~F.col("new").eqNullSafe(F.col("old"))))
    write_lake(fresh.join(differing, LAKE_PARTITIONS, "left_semi"), lake_path, columns=HISTORY_COLUMNS)
    empty_partitions(differing.where("new is null"), lake_path, HISTORY_SCHEMA, LAKE_PARTITIONS)


def empty_partitions(lost: DataFrame, path: str, schema: T.StructType, partitions: list[str]) -> None:
    """Leave the partitions listed in ``lost`` without rows; an ordinary overwrite only replaces those it has rows for."""
    spark = lost.sparkSession
    none = spark.createDataFrame([], schema).drop(*partitions)
    folder = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    for row in lost.select(*partitions).distinct().toLocalIterator():
        names = [folder(c, None if row[c] is None else str(row[c])) for c in partitions]
        none.write.mode("overwrite").parquet("/".join([path, *names]))
