"""Batch jobs over the keyed tick table.

The tick table is built from the quote log (decode, derive ticker, last
arrival per key), stored as Parquet partitioned by date, and read back
with partition pruning by the jobs that need a time range of it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions.duckdb_sql import DECODED_LOG_CTE, TICKS_CTE, quote_time, ticks_cte
from quoteflow.functions.timefmt import parse_quote_time, ts_literal
from quoteflow.operators.messages import (MESSAGE_COLUMNS, QUARANTINE_COLUMNS, decode_log,
                                          distinct_seq, parse_messages, quarantine_messages)
from quoteflow.operators.ticks import (TICK_TABLE_COLUMNS, build_tick_table, read_ticks,
                                       scan_tick_range, tick_text_range, upsert_ticks,
                                       with_tick_date, write_ticks)
from quoteflow.session import ensure_utc, scratch_path, stage
from quoteflow.sources.tables import read_table
from quoteflow.sources.tick_store import dedupe_items, infer_records, inferred_schema


def read_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quote_log")


def tick_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tick table as a plan (not stored): decode, ticker, last arrival per key."""
    return build_tick_table(log_messages(spark, tables_dir))


def log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable messages of the quote log, copies of one seq included."""
    return parse_messages(read_log(spark, tables_dir), dedupe=False)


def ticks_in_text_range(messages: DataFrame, lo: str, hi: str) -> DataFrame:
    """Ticks whose time text lies in [lo, hi], built from the messages in that range alone.

    The time text is part of a tick's key, so a message outside the range can
    never replace one inside, and only the range is shuffled.
    """
    return build_tick_table(tick_text_range(messages, lo, hi))


def write_quarantine(bad: DataFrame, path: str) -> None:
    """Store quarantined messages (seq, arrival_ts, reason, value) as Parquet."""
    bad.write.mode("overwrite").parquet(path)


def store_tick_table(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                     quarantine_path: str | None = None) -> str:
    """Materialize the tick table from the log into ``table_path``; return the path.

    Undecodable messages go to ``quarantine_path`` with seq and reason.
    The rows are upserted by (ticker, last_refreshed), so running the job
    again on the same log leaves the table unchanged.
    """
    return store_ticks_from_log(spark, read_log(spark, tables_dir), table_path, quarantine_path)


def store_ticks_from_log(spark: SparkSession, log: DataFrame, table_path: str | None = None,
                         quarantine_path: str | None = None) -> str:
    """Decode a log (seq, key, value, arrival_ts), upsert its ticks; return the path."""
    ensure_utc(spark)
    table_path = table_path or scratch_path(spark, "ticks")
    if not quarantine_path:
        upsert_ticks(spark, build_tick_table(parse_messages(log, dedupe=False)), table_path)
        return table_path
    # Decode once: the staged rows feed both the quarantine and the ticks.
    # Raw bytes are kept only for rejected messages.
    decoded = stage(decode_log(log, dedupe=False)
                    .withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))))
    write_quarantine(distinct_seq(decoded.where(F.col("reason").isNotNull())
                                  .select(*QUARANTINE_COLUMNS)), quarantine_path)
    good = decoded.where(F.col("reason").isNull()).select(*MESSAGE_COLUMNS)
    upsert_ticks(spark, build_tick_table(good), table_path)
    return table_path


def materialize_ticks(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                      quarantine_path: str | None = None) -> DataFrame:
    """Build (or refresh) the keyed tick table from the quote log and read it back."""
    table_path = table_path or scratch_path(spark, "ticks")
    quarantine_path = quarantine_path or f"{table_path}-quarantine"
    store_tick_table(spark, tables_dir, table_path, quarantine_path)
    return read_ticks(spark, table_path).select(*TICK_TABLE_COLUMNS)


def newest_tick_time(ticks: DataFrame) -> dt.datetime | None:
    """Latest readable quote time of a tick table (one aggregate row)."""
    row = ticks.agg(F.max(parse_quote_time("last_refreshed")).alias("t")).first()
    return row["t"] if row else None


def ticks_as_of(spark: SparkSession, tables_dir: str,
                as_of: str | dt.datetime | None = None) -> DataFrame:
    """The tick table as it stood at ``as_of``: only messages arrived by then.

    Default ``as_of``: 24 hours before the latest arrival in the log.
    """
    ensure_utc(spark)
    log = read_log(spark, tables_dir)
    if as_of is None:
        latest = log.agg(F.max("arrival_ts").alias("t")).first()["t"]
        as_of = (latest or dt.datetime(1970, 1, 1)) - dt.timedelta(hours=24)
    arrived = log.where(F.col("arrival_ts") <= ts_literal(as_of))
    return build_tick_table(parse_messages(arrived, dedupe=False))


def tick_range_scan(spark: SparkSession, tables_dir: str, lo: str | None = None,
                    hi: str | None = None, table_path: str | None = None) -> DataFrame:
    """All tickers' ticks whose time text lies in [lo, hi], compared as text.

    Reads a stored tick table with a derived partition predicate (see
    ``scan_tick_range``), or without ``table_path`` the quote log; no page or
    row limit.  Default range: the last 24 hours before the newest tick's hour.
    """
    messages = None if table_path else log_messages(spark, tables_dir)
    if lo is None or hi is None:
        newest = newest_tick_time(read_ticks(spark, table_path) if table_path else messages)
        top = (newest or dt.datetime(1970, 1, 1)).replace(minute=0, second=0, microsecond=0)
        lo = lo or (top - dt.timedelta(hours=24)).strftime("%Y-%m-%d %H:%M:%S")
        hi = hi or top.strftime("%Y-%m-%d %H:%M:%S")
    return scan_tick_range(spark, table_path, lo, hi) if table_path else ticks_in_text_range(messages, lo, hi)


def infer_tick_items(spark: SparkSession, tables_dir: str, all_attributes: bool = False) -> DataFrame:
    """The tick-store export typed with exact decimal prices, one row per export row.

    ``all_attributes`` adds a column for every attribute found beyond the known ones.
    """
    items = read_table(spark, tables_dir, "tick_items")
    return infer_records(items, inferred_schema(items)) if all_attributes else infer_records(items)


def dedupe_tick_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tick-store export reduced to one typed row per (ticker, last_refreshed)."""
    return dedupe_items(read_table(spark, tables_dir, "tick_items"))


def keyed_upsert(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the quote log's messages into the tick store's export.

    The existing table is the de-duplicated export (no seq); the log's
    decodable messages are upserted into it: new keys are inserted, and a
    key held by new messages takes the row of its highest seq, whole.
    Only the date partitions the messages touch are rewritten.
    """
    ensure_utc(spark)
    table_path = table_path or scratch_path(spark, "upsert")
    existing = with_tick_date(dedupe_tick_items(spark, tables_dir).withColumn("seq", F.lit(None).cast("long")))
    write_ticks(existing.select(*TICK_TABLE_COLUMNS), table_path)
    upsert_ticks(spark, tick_rows(spark, tables_dir), table_path)
    return read_ticks(spark, table_path).select(*TICK_TABLE_COLUMNS)


def parse_log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decodable quote-log message, one per seq, typed, with ticker."""
    return parse_messages(read_log(spark, tables_dir)).select(*MESSAGE_COLUMNS)


def message_quarantine(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Every undecodable quote-log message with one reason, stored in its own table."""
    ensure_utc(spark)
    out_path = out_path or scratch_path(spark, "quarantine")
    write_quarantine(quarantine_messages(read_log(spark, tables_dir)), out_path)
    return spark.read.parquet(out_path)


# DuckDB SQL stating what the jobs return, over views named after the landed tables (tests only).
PARSE_MESSAGES_SQL = DECODED_LOG_CTE + """
SELECT seq, key, arrival_ts, ticker, from_currency_code, from_currency_name, to_currency_code,
       to_currency_name, last_refreshed, time_zone, exchange_rate, bid_price, ask_price
FROM decoded WHERE reason IS NULL"""

MESSAGE_QUARANTINE_SQL = DECODED_LOG_CTE + """
SELECT seq, arrival_ts, reason, value FROM decoded WHERE reason IS NOT NULL"""

_TICK_COLUMNS_SQL = """ticker, last_refreshed, from_currency_code, from_currency_name, to_currency_code,
       to_currency_name, time_zone, exchange_rate, bid_price, ask_price, seq, date"""

MATERIALIZE_TICKS_SQL = TICKS_CTE + f"""
SELECT {_TICK_COLUMNS_SQL} FROM ticks"""

TICKS_AS_OF_SQL = ticks_cte(
    "arrival_ts <= (SELECT max(arrival_ts) - INTERVAL 24 HOUR FROM quote_log)") + f"""
SELECT {_TICK_COLUMNS_SQL} FROM ticks"""

TICK_RANGE_SCAN_SQL = TICKS_CTE + f""",
bounds AS (SELECT date_trunc('hour', max({quote_time('last_refreshed')})) AS hi FROM ticks)
SELECT {_TICK_COLUMNS_SQL} FROM ticks, bounds
WHERE last_refreshed BETWEEN strftime(hi - INTERVAL 24 HOUR, '%Y-%m-%d %H:%M:%S')
                         AND strftime(hi, '%Y-%m-%d %H:%M:%S')"""

