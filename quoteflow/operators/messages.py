"""Decoding the quote log: typed messages and the quarantine of bad ones.

The log may store a message twice under one ``seq`` (identical copies);
every job here counts a seq once.  The de-duplication is an aggregate on
``seq`` whose partial (map-side) step collapses copies before the
shuffle, so a hot group of copies never lands on one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.codec import decode_float_message, message_reason, once, parse_decimal_message
from quoteflow.schemas import QUOTE_FIELDS

MESSAGE_COLUMNS = [
    "seq", "key", "arrival_ts", "ticker",
    "from_currency_code", "from_currency_name", "to_currency_code", "to_currency_name",
    "last_refreshed", "time_zone", "exchange_rate", "bid_price", "ask_price",
]

QUARANTINE_COLUMNS = ["seq", "arrival_ts", "reason", "value"]


def distinct_seq(log: DataFrame) -> DataFrame:
    """One row per seq: rows stored twice under one seq are identical copies."""
    return log.dropDuplicates(["seq"])


def derive_ticker(df: DataFrame, out: str = "ticker") -> DataFrame:
    """ticker = from code immediately followed by to code (no trim, no case change)."""
    return df.withColumn(out, F.concat(F.col("from_currency_code"), F.col("to_currency_code")))


def decode_log(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every log row with its decoded fields and a ``reason`` (null when decodable).

    Columns: seq, key, arrival_ts, value, the nine quote fields, reason, ticker.
    """
    rows = distinct_seq(log) if dedupe else log
    parsed = rows.select("seq", "key", "arrival_ts", "value", once(parse_decimal_message("value")).alias("_p"))
    judged = parsed.select("seq", "key", "arrival_ts", "value", "_p.parsed", once(message_reason("_p")).alias("reason"))
    fields = [F.when(F.col("reason").isNull(), F.col(f"parsed.{f}")).alias(f) for f in QUOTE_FIELDS]
    return derive_ticker(judged.select("seq", "key", "arrival_ts", "value", *fields, "reason"))


def parse_messages(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Decodable messages, one per seq, with exact decimal prices and ticker."""
    return decode_log(log, dedupe).where(F.col("reason").isNull()).select(*MESSAGE_COLUMNS)


def quarantine_messages(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Messages the consumer cannot decode, with the first failing reason, one per seq.

    Copies of a seq decode alike, so the few rejected rows are de-duplicated
    after the decode instead of shuffling the whole log first.
    """
    bad = decode_log(log, dedupe=False).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return distinct_seq(bad) if dedupe else bad


def split_messages(log: DataFrame, dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """(decodable messages, quarantined messages) over one decode."""
    decoded = decode_log(log, dedupe=False)
    good = decoded.where(F.col("reason").isNull()).select(*MESSAGE_COLUMNS)
    bad = decoded.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return (distinct_seq(good), distinct_seq(bad)) if dedupe else (good, bad)


STREAM_TABLE_COLUMNS = ["seq"] + QUOTE_FIELDS


def stream_table_rows(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """The nine-column continuous-SQL view of the log: float prices, no checks.

    One row per seq whose value is UTF-8 text holding a JSON object; other
    messages give no row.  Works on batch and streaming frames.
    """
    rows = distinct_seq(log) if dedupe else log
    return (rows.select("seq", once(decode_float_message("value")).alias("_m"))
            .where(F.col("_m").isNotNull())
            .select("seq", *[F.col(f"_m.{f}").alias(f) for f in QUOTE_FIELDS]))
