"""Audit and monitoring reports over requests, replies, messages and ticks.

All reports are aggregates or bounded windows: partial aggregation runs
before each shuffle, and per-series windows go through the bounded-block
operators of ``series`` so a hot pair never lands on one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.timefmt import is_padded_time, parse_quote_time
from quoteflow.operators.series import number_series, rolling_over_series
from quoteflow.schemas import PRICE_DECIMAL

# Differences of decimal(38,18) prices stay exact when the inputs are
# narrowed to 37 digits first (prices are far below 1e19).
_NARROW_PRICE = "decimal(37,18)"


def _millis_between(later: str, earlier: str):
    return F.floor((F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(1000)).cast("long")


def vendor_error_report(normalized: DataFrame) -> DataFrame:
    """Daily count of rejected replies by reason (date of fetched_at, UTC)."""
    return (normalized.where(F.col("reason").isNotNull())
            .groupBy(F.to_date("fetched_at").alias("date"), "reason")
            .agg(F.count(F.lit(1)).alias("replies")))


def producer_retries(log: DataFrame) -> DataFrame:
    """Messages published again: same key and payload bytes under a later seq.

    One row per seq that is not the smallest of its (key, value) group,
    with the group's first seq and the arrival delay in whole milliseconds.
    The groups are found by an aggregate (partial before the shuffle, so a
    hot group of copies is reduced map-side); only groups with a repeat
    are joined back, and adaptive skew-join handling splits a hot one.
    """
    distinct = log.dropDuplicates(["seq"]).select("seq", "key", "value", "arrival_ts")
    groups = (distinct.groupBy("key", "value")
              .agg(F.count(F.lit(1)).alias("_n"),
                   F.min_by(F.struct(F.col("seq").alias("first_seq"),
                                     F.col("arrival_ts").alias("first_arrival")),
                            F.col("seq")).alias("_f"))
              .where(F.col("_n") >= 2)
              .select("key", "value", "_f.first_seq", "_f.first_arrival"))
    joined = distinct.join(groups, ["key", "value"])
    return (joined.where(F.col("seq") != F.col("first_seq"))
            .select("seq", "first_seq", _millis_between("arrival_ts", "first_arrival").alias("delay_ms")))


def tick_revisions(messages: DataFrame) -> DataFrame:
    """Tick keys written more than once: versions, distinct bids, first and last bid."""
    return (messages.groupBy("ticker", "last_refreshed")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.count_distinct("bid_price").alias("distinct_bids"),
                 F.min_by("bid_price", "seq").alias("first_bid"),
                 F.max_by("bid_price", "seq").alias("last_bid"))
            .where(F.col("versions") >= 2))


def ticker_series(ticks: DataFrame) -> DataFrame:
    """Each ticker's readable ticks in time order with position and the previous tick.

    gap_seconds is ts minus prev_ts in whole seconds (0 for two spellings
    of one instant; null for a series' first tick).
    """
    readable = (ticks.withColumn("ts", parse_quote_time("last_refreshed"))
                .where(F.col("ts").isNotNull()))
    numbered = number_series(readable, ["ticker"], [F.col("ts"), F.col("seq")], "ts")
    linked = rolling_over_series(numbered, ["ticker"], "position", 1,
                                 lambda w: {"prev_ts": F.lag("ts", 1).over(w)})
    gap = F.floor((F.unix_micros("ts") - F.unix_micros("prev_ts")) / F.lit(1_000_000)).cast("long")
    return linked.select("ticker", "last_refreshed", "ts", "position", "prev_ts",
                         gap.alias("gap_seconds"))


def feed_gaps(series: DataFrame, threshold_seconds: int = 300) -> DataFrame:
    """Silences longer than the threshold in each ticker's series."""
    return (series.where(F.col("gap_seconds") > threshold_seconds)
            .select("ticker", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"),
                    "gap_seconds"))


def hourly_bid_range(ticks: DataFrame) -> DataFrame:
    """Per ticker and hour: tick count and first, last, lowest and highest bid.

    first/last go by time, ties broken by the higher seq; only non-null
    bids take part in the four bid columns.
    """
    readable = (ticks.withColumn("ts", parse_quote_time("last_refreshed"))
                .where(F.col("ts").isNotNull()))
    has_bid = F.col("bid_price").isNotNull()
    first_key = F.when(has_bid, F.struct(F.col("ts"), (-F.col("seq")).alias("s")))
    last_key = F.when(has_bid, F.struct(F.col("ts"), F.col("seq")))
    return (readable.groupBy("ticker", F.date_trunc("hour", "ts").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("ticks"),
                 F.min_by("bid_price", first_key).alias("first_bid"),
                 F.max_by("bid_price", last_key).alias("last_bid"),
                 F.min("bid_price").alias("min_bid"),
                 F.max("bid_price").alias("max_bid")))


def daily_bid_bars(ticks: DataFrame) -> DataFrame:
    """Per ticker and quote day: ticks and the open, high, low and close bid.

    open/close go by time, ties broken by the higher seq; only non-null
    bids take part.  Unreadable quote times are left out.
    """
    readable = (ticks.withColumn("ts", parse_quote_time("last_refreshed"))
                .where(F.col("ts").isNotNull()))
    has_bid = F.col("bid_price").isNotNull()
    return (readable.groupBy("ticker", F.to_date("ts").alias("date"))
            .agg(F.count(F.lit(1)).alias("ticks"),
                 F.min_by("bid_price", F.when(has_bid, F.struct(F.col("ts"), (-F.col("seq")).alias("s"))))
                 .alias("open_bid"),
                 F.max("bid_price").alias("high_bid"),
                 F.min("bid_price").alias("low_bid"),
                 F.max_by("bid_price", F.when(has_bid, F.struct(F.col("ts"), F.col("seq"))))
                 .alias("close_bid")))


def quote_arrival_lag(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per ticker and arrival hour: messages and the lag from quote time to arrival.

    lag is arrival_ts minus the quote time (read as UTC) in milliseconds;
    p50 and p95 are approximate percentiles (values of the group, rank
    within 1/accuracy of n), max is exact.  Late messages show up as a
    long tail.
    """
    lag_ms = ((F.unix_micros("arrival_ts") - F.unix_micros(parse_quote_time("last_refreshed")))
              / F.lit(1000)).cast("long")
    rows = messages.withColumn("lag_ms", lag_ms).where(F.col("lag_ms").isNotNull())
    q = F.percentile_approx("lag_ms", [0.5, 0.95], accuracy)
    return (rows.groupBy("ticker", F.date_trunc("hour", "arrival_ts").alias("arrival_hour"))
            .agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"), F.max("lag_ms").alias("max_lag_ms"))
            .select("ticker", "arrival_hour", "messages", F.col("_q")[0].alias("p50_lag_ms"),
                    F.col("_q")[1].alias("p95_lag_ms"), "max_lag_ms"))


def spread_stats(ticks: DataFrame) -> DataFrame:
    """Per ticker and day: ticks with both prices, average and largest spread, crossed quotes.

    A spread or average too large for its decimal type is null.
    """
    both = ticks.where(F.col("date").isNotNull() & F.col("bid_price").isNotNull()
                       & F.col("ask_price").isNotNull())
    spread = F.col("ask_price").try_cast(_NARROW_PRICE) - F.col("bid_price").try_cast(_NARROW_PRICE)
    return (both.withColumn("_spread", spread.try_cast(PRICE_DECIMAL))
            .groupBy("ticker", "date")
            .agg(F.count(F.lit(1)).alias("ticks"),
                 F.try_avg("_spread").alias("avg_spread"),
                 F.max("_spread").alias("max_spread"),
                 F.count(F.when(F.col("ask_price") < F.col("bid_price"), 1)).alias("crossed")))


def approx_distinct_bids(messages: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per ticker and quote day: exact message count and a sketched distinct-bid count.

    The DataSketches HLL sketch counts small groups exactly and large ones
    with a relative standard error of about 1.04 / sqrt(2^lg_config_k)
    (0.8% at the default), well inside a 5% bound; sketches are mergeable,
    so daily results roll up without rescanning.
    """
    dated = (messages.withColumn("date", F.to_date(parse_quote_time("last_refreshed")))
             .where(F.col("date").isNotNull()))
    sketch = F.hll_sketch_agg(F.col("bid_price").cast("string"), lg_config_k)
    return (dated.groupBy("ticker", "date")
            .agg(F.count(F.lit(1)).alias("messages"), sketch.alias("_s"))
            .select("ticker", "date", "messages",
                    F.coalesce(F.hll_sketch_estimate("_s"), F.lit(0)).cast("double").alias("distinct_bids")))


def approx_bid_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per ticker and day: tick count and approximate median and 95th percentile bid."""
    rows = ticks.where(F.col("date").isNotNull() & F.col("bid_price").isNotNull())
    q = F.percentile_approx(F.col("bid_price").cast("double"), [0.5, 0.95], accuracy)
    return (rows.groupBy("ticker", "date")
            .agg(F.count(F.lit(1)).alias("ticks"), q.alias("_q"))
            .select("ticker", "date", "ticks", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def late_ticks_missed_by_lake(final_ticks: DataFrame, run_minute: int = 17,
                              lookback_hours: int = 2) -> DataFrame:
    """Final ticks no hourly run could have seen.

    ``final_ticks`` carries the kept message's ``arrival_ts``.  The last
    run covering a padded time t fires at floor_hour(t) + lookback +
    run_minute; a tick that arrived after it is ``late``.  Unpadded texts
    are never selected by the runs' text bounds: ``unpadded_time``.
    """
    ts = parse_quote_time("last_refreshed")
    last_run = (F.date_trunc("hour", ts)
                + F.make_dt_interval(F.lit(0), F.lit(lookback_hours), F.lit(run_minute)))
    padded = is_padded_time("last_refreshed")
    reason = (F.when(~padded, F.lit("unpadded_time"))
              .when(ts.isNotNull() & (F.col("arrival_ts") > last_run), F.lit("late")))
    return (final_ticks.withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("ticker", "last_refreshed", "seq", "arrival_ts",
                    F.when(padded, last_run).alias("last_run"), "reason"))


def watchlist_coverage(watch: DataFrame, messages: DataFrame) -> DataFrame:
    """Per watch-list pair: decodable messages, distinct quote times, first/last arrival."""
    pairs = watch.select("from_currency", "to_currency", "active").dropDuplicates(
        ["from_currency", "to_currency"])
    keys = pairs.select(F.col("from_currency").alias("from_currency_code"),
                        F.col("to_currency").alias("to_currency_code"))
    matched = messages.join(keys, ["from_currency_code", "to_currency_code"], "left_semi")
    per_pair = (matched.groupBy("from_currency_code", "to_currency_code")
                .agg(F.count(F.lit(1)).alias("messages"),
                     F.count_distinct("last_refreshed").alias("distinct_times"),
                     F.min("arrival_ts").alias("first_arrival"),
                     F.max("arrival_ts").alias("last_arrival")))
    joined = pairs.join(per_pair, (pairs.from_currency == per_pair.from_currency_code)
                        & (pairs.to_currency == per_pair.to_currency_code), "left")
    return joined.select("from_currency", "to_currency", "active",
                         F.coalesce("messages", F.lit(0)).alias("messages"),
                         F.coalesce("distinct_times", F.lit(0)).alias("distinct_times"),
                         "first_arrival", "last_arrival")


def stale_vendor_quotes(usable: DataFrame) -> DataFrame:
    """Per pair, usable replies and those whose quote time did not move.

    ``usable`` holds normalized replies with a null reason and fetched_at.
    Order within a pair: fetched_at then response_id.
    """
    keys = ["from_currency_code", "to_currency_code"]
    numbered = number_series(usable, keys, [F.col("fetched_at"), F.col("response_id")],
                             "fetched_at", position_col="_pos")
    linked = rolling_over_series(numbered, keys, "_pos", 1,
                                 lambda w: {"_prev": F.lag("last_refreshed", 1).over(w)})
    return (linked.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("replies"),
                 F.count(F.when(F.col("last_refreshed") == F.col("_prev"), 1)).alias("repeats")))


def vendor_latency_daily(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per request day and requested pair: replies, mean and max latency in ms."""
    joined = responses.select("request_id", "fetched_at").join(
        requests.select("request_id", "fired_at", "from_currency", "to_currency"), "request_id")
    latency_us = F.unix_micros("fetched_at") - F.unix_micros("fired_at")
    return (joined.withColumn("_us", latency_us)
            .groupBy(F.to_date("fired_at").alias("date"), "from_currency", "to_currency")
            .agg(F.count(F.lit(1)).alias("replies"),
                 (F.avg("_us") / F.lit(1000.0)).alias("avg_latency_ms"),
                 F.floor(F.max("_us") / F.lit(1000)).cast("long").alias("max_latency_ms")))


def ingest_health_hourly(checked_requests: DataFrame, normalized: DataFrame) -> DataFrame:
    """Per request hour: requests fired, invalid ones, replies and usable replies.

    ``checked_requests`` is the output of validate_requests;
    ``normalized`` carries request_id and reason per reply.
    """
    hour = F.date_trunc("hour", "fired_at")
    fired = (checked_requests.groupBy(hour.alias("hour_start"))
             .agg(F.count(F.lit(1)).alias("requests"),
                  F.count(F.when(~F.col("valid"), 1)).alias("invalid")))
    replies = (normalized.select("request_id", "reason")
               .join(checked_requests.select("request_id", "fired_at"), "request_id")
               .groupBy(hour.alias("hour_start"))
               .agg(F.count(F.lit(1)).alias("replies"),
                    F.count(F.when(F.col("reason").isNull(), 1)).alias("good_replies")))
    return (fired.join(replies, "hour_start", "left")
            .select("hour_start", "requests", "invalid",
                    F.coalesce("replies", F.lit(0)).alias("replies"),
                    F.coalesce("good_replies", F.lit(0)).alias("good_replies")))
