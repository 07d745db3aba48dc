"""Report and audit jobs over the landed tables.  Each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions.duckdb_sql import (DECODED_LOG_CTE, PADDED_TIME, TICKS_CTE,
                                               exact_avg_group, normalized_replies_cte, quote_time,
                                               utc)
from quoteflow.functions.timefmt import ts_literal
from quoteflow.operators import reports as R
from quoteflow.operators.messages import MESSAGE_COLUMNS, parse_messages, stream_table_rows
from quoteflow.operators.ticks import (TICK_KEY, TICK_TABLE_COLUMNS, build_tick_table,
                                       latest_per_key, read_ticks, upsert_ticks)
from quoteflow.operators.vendor import normalize_replies, validate_requests
from quoteflow.plans.ingest import active_pairs
from quoteflow.plans.ticks import read_log, tick_rows, write_quarantine
from quoteflow.schemas import ARCHIVED_LOG_SCHEMA, PRICE_FIELDS, QUOTE_FIELDS
from quoteflow.session import ensure_utc, scratch_path, write_tasks
from quoteflow.sources.catalog import register_table
from quoteflow.sources.log import (ARCHIVE_PARTITIONS, archive_log, drop_expired_hours, read_archive, retained,
                                   with_arrival_partitions)
from quoteflow.sources.envelopes import decode_envelope_messages, decode_envelopes, redelivery
from quoteflow.sources.tables import read_table

# Cutoff of the continuous distinct-bids query, as the quote notebook sets it.
DEFAULT_CUTOFF = "2023-06-06 23:00:00"


def vendor_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count of vendor replies rejected by normalization, by reason."""
    return R.vendor_error_report(normalize_replies(read_table(spark, tables_dir, "vendor_responses")))


def vendor_latency_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and requested pair: replies and their latency after the request fired."""
    return R.vendor_latency_daily(read_table(spark, tables_dir, "pair_requests"),
                                  read_table(spark, tables_dir, "vendor_responses"))


def ingest_health_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour: requests fired, invalid requests, replies and usable replies."""
    checked = validate_requests(read_table(spark, tables_dir, "pair_requests"))
    normalized = normalize_replies(read_table(spark, tables_dir, "vendor_responses"))
    return R.ingest_health_hourly(checked, normalized)


def stale_vendor_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair: usable replies, and those whose quote time did not move."""
    usable = normalize_replies(read_table(spark, tables_dir, "vendor_responses")).where(
        F.col("reason").isNull())
    return R.stale_vendor_quotes(usable)


def producer_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the producer published again under a later seq."""
    return R.producer_retries(read_log(spark, tables_dir))


def tick_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tick keys written more than once, with version counts and bid change."""
    return R.tick_revisions(parse_messages(read_log(spark, tables_dir)))


def ticker_series(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Each ticker's ticks in time order, with position and link to the previous tick.

    The result is stored clustered by ticker and sorted by time (range
    partitioned, sorted within files) and read back.
    """
    ensure_utc(spark)
    out_path = out_path or scratch_path(spark, "series")
    series = R.ticker_series(tick_rows(spark, tables_dir))
    (series.repartitionByRange(write_tasks(spark), "ticker", "ts", "position")
     .sortWithinPartitions("ticker", "ts", "position")
     .write.mode("overwrite").parquet(out_path))
    return spark.read.parquet(out_path)


def feed_gaps(spark: SparkSession, tables_dir: str, threshold_seconds: int = 300) -> DataFrame:
    """Silences longer than the threshold in each ticker's series."""
    return R.feed_gaps(R.ticker_series(tick_rows(spark, tables_dir)), threshold_seconds)


def hourly_bid_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and hour: tick count and first, last, lowest and highest bid."""
    return R.hourly_bid_range(tick_rows(spark, tables_dir))


def daily_bid_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and day: open, high, low and close bid from the tick table."""
    return R.daily_bid_bars(tick_rows(spark, tables_dir))


def quote_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and arrival hour: how long quotes took to reach the log."""
    return R.quote_arrival_lag(parse_messages(read_log(spark, tables_dir)))


def spread_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and day: average and largest ask-minus-bid spread."""
    return R.spread_stats(tick_rows(spark, tables_dir))


def approx_distinct_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and day: message count and estimated distinct bids (HLL++)."""
    return R.approx_distinct_bids(parse_messages(read_log(spark, tables_dir)))


def approx_bid_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and day: approximate median and 95th percentile bid."""
    return R.approx_bid_quantiles(tick_rows(spark, tables_dir))


def late_ticks_missed_by_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final ticks that no hourly lake run could have seen."""
    messages = parse_messages(read_log(spark, tables_dir), dedupe=False)
    final = latest_per_key(messages.select(*TICK_KEY, "seq", "arrival_ts"), TICK_KEY)
    return R.late_ticks_missed_by_lake(final)


def watchlist_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per watch-list pair: decodable messages, distinct times, first/last arrival."""
    return R.watchlist_coverage(read_table(spark, tables_dir, "pair_watch"),
                                parse_messages(read_log(spark, tables_dir)))


def watchlist_quotes(spark: SparkSession, tables_dir: str, include_inactive: bool = False) -> DataFrame:
    """Decodable messages whose pair is on the (active) watch list, compared exactly."""
    pairs = active_pairs(read_table(spark, tables_dir, "pair_watch"), include_inactive).select(
        F.col("from_currency").alias("from_currency_code"),
        F.col("to_currency").alias("to_currency_code"))
    messages = parse_messages(read_log(spark, tables_dir))
    return messages.join(pairs, ["from_currency_code", "to_currency_code"],
                      "left_semi").select(*MESSAGE_COLUMNS)


def distinct_bids(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Distinct (last_refreshed, bid) pairs at or after the cutoff, as 32-bit floats."""
    rows = stream_table_rows(read_log(spark, tables_dir))
    return (rows.where(F.col("last_refreshed") >= F.lit(cutoff))
            .select("last_refreshed", "bid_price").distinct())


def decode_delivery_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per delivered record, payload decoded to text, failures marked."""
    envelopes = decode_envelopes(read_table(spark, tables_dir, "delivery_batches"))
    return envelopes.select("batch_id", "attempt", "position", "seq", "partition_key",
                            "arrival_ts", "payload", "error")


def envelope_redelivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered record: how many invocations carried it, over what span."""
    return redelivery(decode_envelopes(read_table(spark, tables_dir, "delivery_batches")))


def materialize_ticks_from_envelopes(spark: SparkSession, tables_dir: str,
                                     table_path: str | None = None,
                                     quarantine_path: str | None = None) -> DataFrame:
    """The tick table built from delivery envelopes, upserted by key.

    Records whose data is not valid base64, not UTF-8 or not a decodable
    quote are quarantined with their reason; re-delivered records collapse
    by seq, and the highest seq per key wins.
    """
    ensure_utc(spark)
    decoded = decode_envelope_messages(read_table(spark, tables_dir, "delivery_batches"))
    table_path = table_path or scratch_path(spark, "envelope-ticks")
    quarantine_path = quarantine_path or f"{table_path}-quarantine"
    write_quarantine(decoded.where(F.col("reason").isNotNull())
                     .select("seq", "arrival_ts", "reason", "value"), quarantine_path)
    good = decoded.where(F.col("reason").isNull()).select(*MESSAGE_COLUMNS)
    upsert_ticks(spark, build_tick_table(good), table_path)
    return read_ticks(spark, table_path).select(*TICK_TABLE_COLUMNS)


def log_retention(spark: SparkSession, tables_dir: str, as_of=None, hours: int = 24,
                  archive_path: str | None = None, table: str = "retained_log") -> DataFrame:
    """The log as the stream retains it: arrivals in [as_of - 24h, as_of], rows unchanged.

    Works on an archive laid out by arrival hour: hours that ended before the
    span are dropped from the catalog table over it, so no row is moved and
    nothing but the span is read.  The files themselves are left to the
    storage's own rules.  Without ``archive_path`` the span's hours of the
    landed log are laid out first.  Rows stored twice stay twice.  Default
    ``as_of``: the latest arrival.
    """
    ensure_utc(spark)
    log = read_archive(spark, archive_path) if archive_path else read_log(spark, tables_dir)
    if as_of is None:
        as_of = log.agg(F.max("arrival_ts").alias("t")).first()["t"] or dt.datetime(1970, 1, 1)
    if archive_path is None:
        archive_path = scratch_path(spark, "retention")
        (with_arrival_partitions(retained(log, as_of, hours))
         .repartitionByRange(write_tasks(spark), "arrival_date", "arrival_hour", "seq")
         .write.partitionBy("arrival_date", "arrival_hour").parquet(archive_path))
    register_table(spark, table, archive_path, ARCHIVED_LOG_SCHEMA, ARCHIVE_PARTITIONS)
    drop_expired_hours(spark, table, as_of, hours)
    first = F.to_date(ts_literal(as_of) - F.make_dt_interval(hours=F.lit(hours)))
    kept = read_archive(spark, archive_path).where(F.col("arrival_date") >= first)
    return retained(kept, as_of, hours).select("seq", "key", "value", "arrival_ts")


def archive_log_by_hour(spark: SparkSession, tables_dir: str, archive_path: str | None = None,
                        max_records_per_file: int | None = None) -> DataFrame:
    """Store the log partitioned by arrival date and hour; one row per seq.

    Appending to an existing archive adds only seqs it does not hold yet.
    """
    ensure_utc(spark)
    archive_path = archive_path or scratch_path(spark, "archive")
    archive_log(spark, read_log(spark, tables_dir), archive_path, max_records_per_file)
    return read_archive(spark, archive_path)


# DuckDB SQL stating what the jobs return, over views named after the landed tables (tests only).
VENDOR_ERROR_REPORT_SQL = normalized_replies_cte() + """
SELECT CAST(fetched_at AS DATE) AS date, reason, count(*) AS replies
FROM normalized WHERE reason IS NOT NULL GROUP BY ALL"""

VENDOR_LATENCY_DAILY_SQL = f"""
SELECT CAST({utc('q.fired_at')} AS DATE) AS date, q.from_currency, q.to_currency, count(*) AS replies,
       avg(epoch_us(r.fetched_at) - epoch_us(q.fired_at)) / 1000.0 AS avg_latency_ms,
       CAST(floor(max(epoch_us(r.fetched_at) - epoch_us(q.fired_at)) / 1000) AS BIGINT) AS max_latency_ms
FROM vendor_responses r JOIN pair_requests q USING (request_id)
GROUP BY ALL"""

INGEST_HEALTH_HOURLY_SQL = normalized_replies_cte() + f""",
req AS (SELECT request_id, date_trunc('hour', {utc('fired_at')}) AS hour_start,
               from_currency IS NULL OR to_currency IS NULL AS bad FROM pair_requests),
a AS (SELECT hour_start, count(*) AS requests, count(*) FILTER (WHERE bad) AS invalid
      FROM req GROUP BY hour_start),
b AS (SELECT req.hour_start, count(*) AS replies, count(*) FILTER (WHERE n.reason IS NULL) AS good
      FROM normalized n JOIN req USING (request_id) GROUP BY req.hour_start)
SELECT a.hour_start, requests, invalid, coalesce(replies, 0) AS replies, coalesce(good, 0) AS good_replies
FROM a LEFT JOIN b USING (hour_start)"""

STALE_VENDOR_QUOTES_SQL = normalized_replies_cte() + """,
usable AS (SELECT *, lag(last_refreshed) OVER (PARTITION BY from_currency_code, to_currency_code
                                               ORDER BY fetched_at, response_id) AS prev
           FROM normalized WHERE reason IS NULL)
SELECT from_currency_code, to_currency_code, count(*) AS replies,
       count(*) FILTER (WHERE last_refreshed = prev) AS repeats
FROM usable GROUP BY ALL"""

PRODUCER_RETRIES_SQL = f"""
WITH d AS (SELECT DISTINCT ON (seq) seq, key, value, {utc('arrival_ts')} AS arrival_ts FROM quote_log),
g AS (SELECT key, value, min(seq) AS first_seq, arg_min(arrival_ts, seq) AS first_arrival, count(*) AS n
      FROM d GROUP BY key, value)
SELECT d.seq, g.first_seq,
       CAST(floor((epoch_us(d.arrival_ts) - epoch_us(g.first_arrival)) / 1000) AS BIGINT) AS delay_ms
FROM d JOIN g USING (key, value) WHERE g.n >= 2 AND d.seq <> g.first_seq"""

TICK_REVISIONS_SQL = DECODED_LOG_CTE + """
SELECT ticker, last_refreshed, count(*) AS versions, count(DISTINCT bid_price) AS distinct_bids,
       arg_min_null(bid_price, seq) AS first_bid, arg_max_null(bid_price, seq) AS last_bid
FROM decoded WHERE reason IS NULL GROUP BY ticker, last_refreshed HAVING count(*) >= 2"""

WATCHLIST_QUOTES_SQL = DECODED_LOG_CTE + """
SELECT seq, key, arrival_ts, ticker, from_currency_code, from_currency_name, to_currency_code,
       to_currency_name, last_refreshed, time_zone, exchange_rate, bid_price, ask_price
FROM decoded m WHERE reason IS NULL AND EXISTS (
  SELECT 1 FROM pair_watch w WHERE w.active AND w.from_currency = m.from_currency_code
                               AND w.to_currency = m.to_currency_code)"""

WATCHLIST_COVERAGE_SQL = DECODED_LOG_CTE + """,
agg AS (SELECT from_currency_code, to_currency_code, count(*) AS messages,
               count(DISTINCT last_refreshed) AS distinct_times,
               min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
        FROM decoded WHERE reason IS NULL GROUP BY ALL)
SELECT w.from_currency, w.to_currency, w.active, coalesce(a.messages, 0) AS messages,
       coalesce(a.distinct_times, 0) AS distinct_times, a.first_arrival, a.last_arrival
FROM pair_watch w LEFT JOIN agg a
  ON a.from_currency_code = w.from_currency AND a.to_currency_code = w.to_currency"""

HOURLY_BID_RANGE_SQL = TICKS_CTE + f""",
t AS (SELECT *, {quote_time('last_refreshed')} AS ts FROM ticks)
SELECT ticker, date_trunc('hour', ts) AS hour_start, count(*) AS ticks,
       arg_min(bid_price, struct_pack(a := ts, b := -seq)) FILTER (WHERE bid_price IS NOT NULL) AS first_bid,
       arg_max(bid_price, struct_pack(a := ts, b := seq)) FILTER (WHERE bid_price IS NOT NULL) AS last_bid,
       min(bid_price) AS min_bid, max(bid_price) AS max_bid
FROM t WHERE ts IS NOT NULL GROUP BY ALL"""

SPREAD_STATS_SQL = TICKS_CTE + f""",
s AS (SELECT ticker, date, bid_price, ask_price, ask_price - bid_price AS spread FROM ticks
      WHERE date IS NOT NULL AND bid_price IS NOT NULL AND ask_price IS NOT NULL)
SELECT ticker, date, count(*) AS ticks, {exact_avg_group('spread')} AS avg_spread,
       max(spread) AS max_spread, count(*) FILTER (WHERE ask_price < bid_price) AS crossed
FROM s GROUP BY ticker, date"""

LATE_TICKS_MISSED_BY_LAKE_SQL = TICKS_CTE + f""",
t AS (SELECT *, regexp_full_match(last_refreshed, {PADDED_TIME}) AS padded,
             date_trunc('hour', {quote_time('last_refreshed')}) + INTERVAL 137 MINUTE AS run_at FROM ticks)
SELECT ticker, last_refreshed, seq, arrival_ts, CASE WHEN padded THEN run_at END AS last_run,
       CASE WHEN NOT padded THEN 'unpadded_time' ELSE 'late' END AS reason
FROM t WHERE NOT padded OR (run_at IS NOT NULL AND arrival_ts > run_at)"""

STREAM_TABLE_SQL = f"""
WITH d AS (SELECT DISTINCT ON (seq) seq, value FROM quote_log),
j AS (SELECT seq, try(decode(value)) AS txt FROM d),
o AS (SELECT seq, txt::JSON AS js FROM j
      WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT')
SELECT seq, {', '.join(
    f"CASE WHEN json_type(js, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    f"THEN CAST(CAST(json_extract_string(js, '$.{f}') AS DOUBLE) AS FLOAT) END AS {f}"
    if f in PRICE_FIELDS else f"json_extract_string(js, '$.{f}') AS {f}" for f in QUOTE_FIELDS)}
FROM o"""

DISTINCT_BIDS_SQL = f"""
SELECT DISTINCT last_refreshed, bid_price FROM ({STREAM_TABLE_SQL})
WHERE last_refreshed >= '{DEFAULT_CUTOFF}'"""

_ENVELOPE_RECORDS_SQL = """
SELECT batch_id, attempt, invoked_at, unnest(records) AS rec,
       CAST(generate_subscripts(records, 1) - 1 AS INTEGER) AS position
FROM delivery_batches"""

DECODE_ENVELOPES_SQL = f"""
WITH r AS ({_ENVELOPE_RECORDS_SQL}),
d AS (SELECT *, CASE WHEN regexp_full_match(rec.kinesis.data,
              '([A-Za-z0-9+/]{{4}})*([A-Za-z0-9+/]{{2}}==|[A-Za-z0-9+/]{{3}}=)?')
              THEN try(from_base64(rec.kinesis.data)) END AS raw FROM r)
SELECT batch_id, attempt, position, TRY_CAST(rec.kinesis.sequenceNumber AS BIGINT) AS seq,
       rec.kinesis.partitionKey AS partition_key,
       make_timestamp(CAST(round(rec.kinesis.approximateArrivalTimestamp * 1000000) AS BIGINT)) AS arrival_ts,
       try(decode(raw)) AS payload,
       CASE WHEN raw IS NULL THEN 'bad_base64' WHEN try(decode(raw)) IS NULL THEN 'bad_utf8' END AS error
FROM d"""

ENVELOPE_REDELIVERY_SQL = f"""
WITH r AS ({_ENVELOPE_RECORDS_SQL})
SELECT TRY_CAST(rec.kinesis.sequenceNumber AS BIGINT) AS seq, count(DISTINCT batch_id) AS deliveries,
       min({utc('invoked_at')}) AS first_invoked, max({utc('invoked_at')}) AS last_invoked,
       max(attempt) AS max_attempt
FROM r WHERE TRY_CAST(rec.kinesis.sequenceNumber AS BIGINT) IS NOT NULL GROUP BY 1"""

LOG_RETENTION_SQL = f"""
SELECT seq, key, value, {utc('arrival_ts')} AS arrival_ts FROM quote_log
WHERE arrival_ts >= (SELECT max(arrival_ts) - INTERVAL 24 HOUR FROM quote_log)
  AND arrival_ts <= (SELECT max(arrival_ts) FROM quote_log)"""

ARCHIVE_LOG_BY_HOUR_SQL = f"""
SELECT DISTINCT ON (seq) seq, key, value, {utc('arrival_ts')} AS arrival_ts,
       CAST({utc('arrival_ts')} AS DATE) AS arrival_date, strftime({utc('arrival_ts')}, '%H') AS arrival_hour
FROM quote_log"""

TICKER_SERIES_SQL = TICKS_CTE + f""",
t AS (SELECT ticker, last_refreshed, seq, {quote_time('last_refreshed')} AS ts FROM ticks),
s AS (SELECT ticker, last_refreshed, ts,
             row_number() OVER (PARTITION BY ticker ORDER BY ts, seq) AS position,
             lag(ts) OVER (PARTITION BY ticker ORDER BY ts, seq) AS prev_ts
      FROM t WHERE ts IS NOT NULL)
SELECT ticker, last_refreshed, ts, position, prev_ts,
       CAST(floor((epoch_us(ts) - epoch_us(prev_ts)) / 1000000) AS BIGINT) AS gap_seconds
FROM s"""

FEED_GAPS_SQL = f"""
SELECT ticker, prev_ts AS gap_start, ts AS gap_end, gap_seconds
FROM ({TICKER_SERIES_SQL}) WHERE gap_seconds > 300"""

DAILY_BID_BARS_SQL = TICKS_CTE + f""",
t AS (SELECT *, {quote_time('last_refreshed')} AS ts FROM ticks)
SELECT ticker, CAST(ts AS DATE) AS date, count(*) AS ticks,
       arg_min(bid_price, struct_pack(a := ts, b := -seq)) FILTER (WHERE bid_price IS NOT NULL) AS open_bid,
       max(bid_price) AS high_bid, min(bid_price) AS low_bid,
       arg_max(bid_price, struct_pack(a := ts, b := seq)) FILTER (WHERE bid_price IS NOT NULL) AS close_bid
FROM t WHERE ts IS NOT NULL GROUP BY ALL"""
