"""Finding and mending what late and revised ticks left wrong in the lake.

An hourly run sees only the messages that have arrived by then.  Ticks that
come later, or that are published again with another bid, stay out of the
hours that were already written.  ``lake_vs_ticks_drift`` counts them per lake
partition, and ``lake_repair`` computes exactly those partitions anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions.duckdb_sql import DECODED_LOG_CTE, exact_avg, quote_time
from quoteflow.functions.timefmt import parse_quote_time
from quoteflow.operators.lake import add_partition_columns, read_lake, with_quote_timestamp, write_lake
from quoteflow.operators.messages import parse_messages
from quoteflow.operators.ticks import build_tick_table
from quoteflow.plans.lake import LOOKBACK_HOURS, RUN_MINUTE, in_hours_window, whole_hour_rows
from quoteflow.plans.ticks import read_log
from quoteflow.schemas import LAKE_PARTITIONS, LAKE_SMA_PERIODS
from quoteflow.session import ensure_utc, scratch_path, stage


def settled_lake_rows(messages: DataFrame) -> DataFrame:
    """The lake as hourly runs leave it, computed for all hours at once.

    The run that starts two hours and some minutes after an hour began is the
    last to write that hour, and the hour opens its window.  So each tick is
    taken from the messages that had arrived by that run, and its averages
    start at the top of the hour.
    """
    hour = F.date_trunc("hour", parse_quote_time("last_refreshed"))
    run = hour + F.make_dt_interval(hours=F.lit(LOOKBACK_HOURS), mins=F.lit(RUN_MINUTE))
    return whole_hour_rows(build_tick_table(messages.where((F.col("arrival_ts") <= run) & in_hours_window())))


def lake_drift(lake: DataFrame, ticks: DataFrame) -> DataFrame:
    """Partitions in which the lake lacks ticks or holds them with another bid.

    Returns ticker, date, hour, the number of ticks there, ``missing`` (no lake
    row at that time) and ``changed`` (rows, but none with the tick's bid).
    """
    held = lake.groupBy("ticker", "last_refreshed").agg(F.collect_set(F.struct("bid_price")).alias("bids"))
    timed = add_partition_columns(with_quote_timestamp(ticks).where(F.col("last_refreshed").isNotNull()))
    found = (timed.select(*LAKE_PARTITIONS, "last_refreshed", "bid_price")
             .join(held, ["ticker", "last_refreshed"], "left"))
    return (found.groupBy(*LAKE_PARTITIONS)
            .agg(F.count("*").alias("ticks"),
                 F.count_if(F.col("bids").isNull()).alias("missing"),
                 F.count_if(~F.array_contains("bids", F.struct("bid_price"))).alias("changed"))
            .where("missing + changed > 0"))


def repair_lake(spark: SparkSession, lake_path: str, ticks: DataFrame, report_path: str) -> None:
    """Replace the partitions that ``lake_drift`` lists; all others stay as they are.

    The list, with its counts, is written to ``report_path`` first.  A second
    repair finds nothing to do.
    """
    drift = lake_drift(read_lake(spark, lake_path, missing_ok=True), ticks)
    drift.write.mode("overwrite").parquet(report_path)
    wrong = spark.read.schema(drift.schema).parquet(report_path).select(*LAKE_PARTITIONS)
    write_lake(whole_hour_rows(ticks).join(wrong, LAKE_PARTITIONS, "left_semi"), lake_path)


def lake_vs_ticks_drift(spark: SparkSession, tables_dir: str, lake_path: str | None = None) -> DataFrame:
    """Missing and changed ticks per partition of the lake at ``lake_path``.

    Default: the lake that hourly runs over the whole log leave.
    """
    ensure_utc(spark)
    messages = stage(parse_messages(read_log(spark, tables_dir), dedupe=False))
    lake = read_lake(spark, lake_path) if lake_path else settled_lake_rows(messages)
    return lake_drift(lake, build_tick_table(messages))


def lake_repair(spark: SparkSession, tables_dir: str, lake_path: str | None = None,
                report_path: str | None = None) -> DataFrame:
    """Repair the lake at ``lake_path`` from the quote log and return all of it.

    Default: the lake that hourly runs over the whole log leave, written to a
    new folder.  The repaired partitions are reported beside the lake.
    """
    ensure_utc(spark)
    messages = stage(parse_messages(read_log(spark, tables_dir), dedupe=False))
    if lake_path is None:
        lake_path = scratch_path(spark, "lake")
        write_lake(settled_lake_rows(messages), lake_path)
    repair_lake(spark, lake_path, build_tick_table(messages), report_path or f"{lake_path}-repairs")
    return read_lake(spark, lake_path, missing_ok=True)


# DuckDB SQL stating what the jobs return, over views named after the landed tables (tests only).
_HOUR_FRAME = "PARTITION BY ticker, date_trunc('hour', ts) ORDER BY ts, seq ROWS BETWEEN {} PRECEDING AND CURRENT ROW"

_DRIFT_CTE = DECODED_LOG_CTE + f""",
timed AS (SELECT *, {quote_time('last_refreshed')} AS ts FROM decoded WHERE reason IS NULL),
final AS (SELECT * FROM timed WHERE ts IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY ticker, last_refreshed ORDER BY seq DESC) = 1),
lake AS (SELECT * FROM timed
         WHERE arrival_ts <= date_trunc('hour', ts) + INTERVAL 137 MINUTE
           AND last_refreshed BETWEEN strftime(date_trunc('hour', ts), '%Y-%m-%d %H:%M:%S')
                                  AND strftime(date_trunc('hour', ts) + INTERVAL 2 HOUR, '%Y-%m-%d %H:%M:%S')
         QUALIFY row_number() OVER (PARTITION BY ticker, last_refreshed ORDER BY seq DESC) = 1),
compared AS (SELECT ticker, date_trunc('hour', ts) AS h,
    NOT EXISTS (SELECT 1 FROM lake l WHERE l.ticker = f.ticker AND l.ts = f.ts) AS missing,
    EXISTS (SELECT 1 FROM lake l WHERE l.ticker = f.ticker AND l.ts = f.ts
              AND l.bid_price IS NOT DISTINCT FROM f.bid_price) AS same
  FROM final f),
drift AS (SELECT ticker, h, count(*) AS ticks, count_if(missing) AS missing,
                 count_if(NOT missing AND NOT same) AS changed
          FROM compared GROUP BY ticker, h HAVING bool_or(NOT same))"""

LAKE_VS_TICKS_DRIFT_SQL = _DRIFT_CTE + """
SELECT ticker, CAST(h AS DATE) AS date, strftime(h, '%H') AS hour, ticks, missing, changed FROM drift"""

LAKE_REPAIR_SQL = _DRIFT_CTE + f""",
repaired AS (
  SELECT * FROM lake l WHERE NOT EXISTS
    (SELECT 1 FROM drift d WHERE d.ticker = l.ticker AND d.h = date_trunc('hour', l.ts))
  UNION ALL
  SELECT * FROM final f WHERE EXISTS
    (SELECT 1 FROM drift d WHERE d.ticker = f.ticker AND d.h = date_trunc('hour', f.ts)))
SELECT from_currency_code, from_currency_name, to_currency_code, to_currency_name, time_zone, ts AS last_refreshed,
       exchange_rate, bid_price, ask_price,
       {', '.join(f"{exact_avg('bid_price', _HOUR_FRAME.format(p))} AS sma_{p}" for p in LAKE_SMA_PERIODS)},
       ticker, CAST(ts AS DATE) AS date, strftime(ts, '%H') AS hour
FROM repaired"""
