"""Batch jobs that build and query the averages lake.

The hourly job reads the last two hours of ticks (text bounds, both ends
included), adds four bid moving averages per ticker over exactly those
rows, and replaces the (ticker, date, hour) partitions it produces.  The
bounds come from one explicit ``as_of``.  Replays, backfills and the
warm-up variant reuse the same operators.

Parameters left as ``None`` default to the data: ``as_of`` to the hour of
the newest readable tick plus 17 minutes, so a run over a landed log
covers its most recent two hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.functions.duckdb_sql import TICKS_CTE, exact_avg, quote_time
from quoteflow.functions.timefmt import (PADDED_TIME_PATTERN, floor_hour, lookback_bounds, parse_quote_time,
                                         to_datetime, ts_literal)
from quoteflow.operators.averages import (add_moving_averages, lake_sma_periods, running_sums_fit,
                                          sma_expressions)
from quoteflow.operators.lake import (add_partition_columns, by_lake_partition, latest_averages, partition_stats,
                                      read_lake, to_lake_rows, with_quote_timestamp, write_lake)
from quoteflow.operators.ticks import TICK_TABLE_COLUMNS, build_tick_table, read_ticks, scan_tick_range
from quoteflow.plans.ticks import log_messages, newest_tick_time, store_tick_table
from quoteflow.schemas import LAKE_COLUMNS, LAKE_PARTITIONS, LAKE_SCHEMA, LAKE_SMA_PERIODS
from quoteflow.session import ensure_utc, scratch_path, stage

RUN_MINUTE = 17  # hourly runs fire at 17 minutes past the hour
LOOKBACK_HOURS = 2
REPLAY_HOURS = 6


def _tick_table(spark: SparkSession, tables_dir: str, tick_path: str | None) -> str:
    return tick_path or store_tick_table(spark, tables_dir)


def run_after(ticks: DataFrame) -> dt.datetime:
    """The hour of the newest readable tick (or message), plus the run minute."""
    return floor_hour(newest_tick_time(ticks) or dt.datetime(1970, 1, 1)) + dt.timedelta(minutes=RUN_MINUTE)


def default_as_of(spark: SparkSession, tick_path: str) -> dt.datetime:
    """The time of the run after the newest readable tick of a stored table."""
    return run_after(read_ticks(spark, tick_path))


def as_of_window(as_of) -> Column:
    """Whether a tick's time lies in [floor(as_of) - 2h, floor(as_of)], as text and also as time.

    Unpadded text can sort between the bounds though its time lies hours away;
    such a tick would otherwise replace a complete hour of the lake.
    """
    lo, hi = lookback_bounds(as_of, LOOKBACK_HOURS)
    return (F.col("last_refreshed").between(lo, hi)
            & parse_quote_time("last_refreshed").between(ts_literal(lo), ts_literal(hi)))


def hourly_window_rows(spark: SparkSession, tick_path: str, as_of) -> DataFrame:
    """The ticks of one run's window, read from the stored tick table with partition pruning."""
    return scan_tick_range(spark, tick_path, *lookback_bounds(as_of, LOOKBACK_HOURS)).where(as_of_window(as_of))


def run_hourly(window: DataFrame, lake_path: str, exact_n: bool = False) -> None:
    """One hourly run: averages over the window's ticks, dynamic partition overwrite."""
    write_lake(to_lake_rows(window, exact_n=exact_n), lake_path)


def _window_of(lake: DataFrame, as_of) -> DataFrame:
    """Lake rows of one run's window; the date filter prunes lake partitions."""
    lo, hi = lookback_bounds(as_of, LOOKBACK_HOURS)
    return (lake.where(F.col("date").between(F.lit(lo[:10]).cast("date"), F.lit(hi[:10]).cast("date")))
            .where(F.col("last_refreshed").between(ts_literal(lo), ts_literal(hi))))


def hourly_lake_etl(spark: SparkSession, tables_dir: str, as_of=None,
                    lake_path: str | None = None, tick_path: str | None = None,
                    exact_n: bool = False) -> DataFrame:
    """The hourly job: last two hours of ticks + four bid SMAs -> lake partitions.

    Without ``tick_path``, the window's ticks are built from the quote log, of
    which only the window is shuffled.  Returns the lake rows of the window's
    hours after the write.  Empty input writes nothing and succeeds.
    """
    ensure_utc(spark)
    lake_path = lake_path or scratch_path(spark, "lake")
    if tick_path:
        as_of = as_of or default_as_of(spark, tick_path)
        window = hourly_window_rows(spark, tick_path, as_of)
    else:
        messages = log_messages(spark, tables_dir)
        as_of = as_of or run_after(messages)
        window = build_tick_table(messages.where(as_of_window(as_of)))
    run_hourly(window, lake_path, exact_n)
    return _window_of(read_lake(spark, lake_path, missing_ok=True), as_of)


def sma_exact_n(spark: SparkSession, tables_dir: str, as_of=None,
                lake_path: str | None = None) -> DataFrame:
    """The hourly job with each sma_N over exactly N rows (current + N-1 earlier)."""
    return hourly_lake_etl(spark, tables_dir, as_of, lake_path, exact_n=True)


def replay_hours(first, last) -> list[dt.datetime]:
    """Run times of a replay: each hour from first to last, plus the run minute."""
    start, stop = floor_hour(first), floor_hour(last)
    hours = int((stop - start).total_seconds() // 3600)
    return [start + dt.timedelta(hours=h, minutes=RUN_MINUTE) for h in range(hours + 1)]


def hourly_lake_replay(spark: SparkSession, tables_dir: str, first=None, last=None,
                       lake_path: str | None = None, tick_path: str | None = None) -> DataFrame:
    """Replay the hourly job for each hour in [first, last] in order; return the lake.

    Every run reads the same stored tick table with partition pruning and
    replaces exactly the partitions it writes, so settled hours carry the
    averages of the last run that wrote them.  Default range: the last six
    hours up to the newest tick's hour.
    """
    ensure_utc(spark)
    tick_path = _tick_table(spark, tables_dir, tick_path)
    if last is None:
        last = floor_hour(default_as_of(spark, tick_path))
    if first is None:
        first = floor_hour(last) - dt.timedelta(hours=REPLAY_HOURS - 1)
    lake_path = lake_path or scratch_path(spark, "lake")
    for as_of in replay_hours(first, last):
        run_hourly(hourly_window_rows(spark, tick_path, as_of), lake_path)
    return read_lake(spark, lake_path, missing_ok=True)


def whole_hour_rows(ticks: DataFrame) -> DataFrame:
    """Lake rows whose averages start afresh in every (ticker, date, hour).

    An hour of one ticker has at most a few thousand different quote times, so
    a plain window over it stays small however long the history is.
    """
    timed = with_quote_timestamp(ticks).where(F.col("last_refreshed").isNotNull())
    hour = Window.partitionBy(*LAKE_PARTITIONS).orderBy("last_refreshed", "seq")
    return (add_partition_columns(timed)
            .withColumns(sma_expressions(hour, "bid_price", lake_sma_periods())).select(*LAKE_COLUMNS))


def in_hours_window():
    """Whether the run whose window a tick's hour opens takes it: its time text lies within the bounds."""
    hour = F.date_trunc("hour", parse_quote_time("last_refreshed"))
    ends = hour + F.make_dt_interval(hours=F.lit(LOOKBACK_HOURS))
    return F.col("last_refreshed").between(F.date_format(hour, PADDED_TIME_PATTERN),
                                           F.date_format(ends, PADDED_TIME_PATTERN))


def first_hour(spark: SparkSession, tick_path: str) -> dt.datetime | None:
    """The hour of the oldest readable tick."""
    oldest = readable_ticks(read_ticks(spark, tick_path)).agg(F.min("ts")).first()[0]
    return oldest and floor_hour(oldest)


def replayed_lake(spark: SparkSession, tables_dir: str, first=None, last=None,
                  tick_path: str | None = None) -> DataFrame:
    """The lake that ``hourly_lake_replay`` leaves, computed in one pass for all its hours.

    The last run to write an hour has it at the start of its window, so averages
    start there afresh.  Only the hours in the window of the replay's very last
    run are as that run writes them.  Default range: all hours from the oldest
    tick's to the newest tick's.
    """
    ensure_utc(spark)
    tick_path = _tick_table(spark, tables_dir, tick_path)
    last = floor_hour(last or default_as_of(spark, tick_path))
    first = floor_hour(first or first_hour(spark, tick_path) or last)
    if first > last:
        return spark.createDataFrame([], LAKE_SCHEMA).select(*LAKE_COLUMNS)
    back = dt.timedelta(hours=LOOKBACK_HOURS)
    time = parse_quote_time("last_refreshed")
    settled = read_ticks(spark, tick_path).where(
        (time >= ts_literal(first - back)) & (time < ts_literal(last - back)) & in_hours_window())
    return whole_hour_rows(settled).unionByName(to_lake_rows(hourly_window_rows(spark, tick_path, last)))


def lake_partition_stats(spark: SparkSession, tables_dir: str, first=None, last=None) -> DataFrame:
    """Every lake partition after a replay, by default of all hours: row count and time range."""
    return partition_stats(replayed_lake(spark, tables_dir, first, last))


def lake_latest_averages(spark: SparkSession, tables_dir: str, first=None, last=None) -> DataFrame:
    """Per ticker, the latest lake row after a replay, by default of all hours, with bid and averages."""
    return latest_averages(replayed_lake(spark, tables_dir, first, last))


def partition_overwrite(spark: SparkSession, tables_dir: str, as_of_a=None, as_of_b=None,
                        lake_path: str | None = None) -> DataFrame:
    """Write run A, then run B; B replaces only the partitions it holds.

    Default: B is the newest hour's run and A the run an hour earlier.
    """
    ensure_utc(spark)
    messages = log_messages(spark, tables_dir)
    as_of_b = as_of_b or run_after(messages)
    as_of_a = as_of_a or (to_datetime(as_of_b) - dt.timedelta(hours=1))
    if to_datetime(as_of_a) >= to_datetime(as_of_b):
        raise ValueError("as_of_a must be earlier than as_of_b")
    lake_path = lake_path or scratch_path(spark, "lake")
    both = stage(build_tick_table(messages.where(as_of_window(as_of_a) | as_of_window(as_of_b))))
    for as_of in (as_of_a, as_of_b):
        run_hourly(both.where(as_of_window(as_of)), lake_path)
    return read_lake(spark, lake_path)


def readable_ticks(ticks: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Ticks with their quote time parsed; unreadable times are dropped."""
    return ticks.withColumn(ts_col, parse_quote_time("last_refreshed")).where(F.col(ts_col).isNotNull())


def backfill_rows(spark: SparkSession, tick_path: str, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Lake rows of the stored ticks whose parsed time lies in [lo, hi); averages run over those ticks only."""
    ticks = read_ticks(spark, tick_path)
    in_range = (with_quote_timestamp(ticks, "_ts")
                .where(F.col("date").between(F.lit(lo.date()), F.lit(hi.date())))
                .where((F.col("_ts") >= ts_literal(lo)) & (F.col("_ts") < ts_literal(hi)))
                .drop("_ts").select(*TICK_TABLE_COLUMNS))
    return to_lake_rows(in_range, running_sums=running_sums_fit(ticks, "bid_price", lake_sma_periods()))


def lake_backfill(spark: SparkSession, tables_dir: str, lo=None, hi=None,
                  lake_path: str | None = None, tick_path: str | None = None) -> DataFrame:
    """Recompute the lake for the half-open range [lo, hi) in one run.

    Rows are ticks whose parsed time lies in [lo, hi); averages run over
    those rows only.  No row at or after ``hi`` is written, so a boundary
    tick can never overwrite a complete hour, and partitions outside the
    range are untouched.  Default: all hours that have ticks.
    """
    ensure_utc(spark)
    tick_path = _tick_table(spark, tables_dir, tick_path)
    if hi is None:
        hi = floor_hour(default_as_of(spark, tick_path)) + dt.timedelta(hours=1)
    if lo is None:
        before = floor_hour(hi) - dt.timedelta(hours=1)
        lo = min(first_hour(spark, tick_path) or before, before)
    lo_t, hi_t = floor_hour(lo), floor_hour(hi)
    if lo_t >= hi_t:
        raise ValueError("lo must be earlier than hi")
    rows = backfill_rows(spark, tick_path, lo_t, hi_t)
    if lake_path is None:  # a new lake holds these rows and no others
        return write_history(rows, scratch_path(spark, "lake"))
    write_lake(rows, lake_path)
    lake = read_lake(spark, lake_path)
    return lake.where((F.col("last_refreshed") >= ts_literal(lo_t)) & (F.col("last_refreshed") < ts_literal(hi_t)))


def averaged_history(ticks: DataFrame) -> DataFrame:
    """All ticks with a readable time, ``last_refreshed`` parsed, and the lake's averages over the whole history."""
    timed = with_quote_timestamp(ticks).where(F.col("last_refreshed").isNotNull())
    periods = lake_sma_periods()
    return add_moving_averages(timed, "bid_price", periods, ["ticker"], "last_refreshed", "seq",
                               running_sums=running_sums_fit(ticks, "bid_price", periods))


def sma_full_history(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                     tick_path: str | None = None) -> DataFrame:
    """The four bid SMAs per ticker over the entire tick history, with seq.

    Ordered by parsed time then seq; unreadable times are left out.  The
    result is written as Parquet partitioned by ticker, date and hour.
    """
    ensure_utc(spark)
    tick_path = _tick_table(spark, tables_dir, tick_path)
    rows = add_partition_columns(averaged_history(read_ticks(spark, tick_path)))
    return write_history(rows.select(*LAKE_COLUMNS, "seq"), out_path or scratch_path(spark, "sma-history"))


def write_history(rows: DataFrame, path: str) -> DataFrame:
    """Write lake rows of a whole history by ticker, date and hour, and return them."""
    staged = stage(rows)
    by_lake_partition(staged).write.mode("overwrite").partitionBy(*LAKE_PARTITIONS).parquet(path)
    # The staged rows are exactly what was written; reading them back
    # avoids listing and opening every partition file again.
    return staged


def warmup_start(ticks: DataFrame, lo_ts: dt.datetime, rows_needed: int) -> DataFrame:
    """Per ticker, the earliest date from which ``rows_needed`` ticks precede lo_ts.

    Counts ticks per (ticker, date) before ``lo_ts`` -- one small row per
    ticker and day -- and walks back from ``lo_ts`` until enough rows are
    covered; a ticker with fewer rows in all its history starts at its
    first date.
    """
    before = ticks.where(F.col("ts") < ts_literal(lo_ts))
    per_day = before.groupBy("ticker", "date").agg(F.count(F.lit(1)).alias("n"))
    back = Window.partitionBy("ticker").orderBy(F.col("date").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    walked = per_day.withColumn("covered", F.sum("n").over(back))
    return walked.groupBy("ticker").agg(
        F.coalesce(F.max(F.when(F.col("covered") >= rows_needed, F.col("date"))),
                   F.min("date")).alias("warm_from"))


def sma_with_warmup(spark: SparkSession, tables_dir: str, as_of=None,
                    lake_path: str | None = None, tick_path: str | None = None) -> DataFrame:
    """The hourly window whose averages also count ticks before the window.

    Rows are those of the hourly job; each frame may reach back into the
    ticks before ``lo``, ordered by parsed time then seq over the whole
    tick table, so averages never restart at a run boundary.  Only the
    last ``max(period)`` ticks before the window are read, per ticker.
    Overwrites only the window's partitions.
    """
    ensure_utc(spark)
    tick_path = _tick_table(spark, tables_dir, tick_path)
    as_of = as_of or default_as_of(spark, tick_path)
    lo, hi = lookback_bounds(as_of, LOOKBACK_HOURS)
    lo_ts, hi_ts = to_datetime(lo), to_datetime(hi)
    ticks = readable_ticks(read_ticks(spark, tick_path))
    need = max(LAKE_SMA_PERIODS)
    starts = warmup_start(ticks, lo_ts, need)
    # Candidates: every readable tick up to hi (the selected rows' frames
    # never reach later ticks) from the ticker's warm-up date on.
    cand = (ticks.where(F.col("ts") <= ts_literal(hi_ts))
            .join(starts, "ticker", "left")
            .where((F.col("ts") >= ts_literal(lo_ts)) | (F.col("date") >= F.col("warm_from")))
            .drop("warm_from"))
    periods = {f"sma_{p}": p for p in LAKE_SMA_PERIODS}
    averaged = add_moving_averages(cand, "bid_price", periods, ["ticker"], "ts", "seq")
    selected = averaged.where(as_of_window(as_of))
    rows = add_partition_columns(selected.withColumn("last_refreshed", F.col("ts")))
    lake_path = lake_path or scratch_path(spark, "lake")
    write_lake(rows.select(*LAKE_COLUMNS), lake_path)
    return _window_of(read_lake(spark, lake_path), as_of)


def moving_average(spark: SparkSession, tables_dir: str, column: str = "bid_price",
                   period: int = 10, tick_path: str | None = None) -> DataFrame:
    """One SMA of ``column`` over N+1 rows per ticker, over the whole tick history."""
    if column not in ("exchange_rate", "bid_price", "ask_price"):
        raise ValueError(f"not a price column: {column}")
    if period < 0:
        raise ValueError("period must be >= 0")
    ensure_utc(spark)
    tick_path = _tick_table(spark, tables_dir, tick_path)
    ticks = readable_ticks(read_ticks(spark, tick_path))
    averaged = add_moving_averages(ticks, column, {"sma": period}, ["ticker"], "ts", "seq",
                                   running_sums=running_sums_fit(ticks, column, {"sma": period}))
    return averaged.select("ticker", "last_refreshed", "ts", F.col(column).alias("value"), "sma")


# DuckDB SQL stating what the jobs return, over views named after the landed tables (tests only).
LAKE_SELECT = """from_currency_code, from_currency_name, to_currency_code, to_currency_name, time_zone,
       ts AS last_refreshed, exchange_rate, bid_price, ask_price, sma_10, sma_30, sma_60, sma_100,
       ticker, CAST(ts AS DATE) AS date, strftime(ts, '%H') AS hour"""

_NEWEST_HOUR = f"bounds AS (SELECT date_trunc('hour', max({quote_time('last_refreshed')})) AS hi FROM ticks)"


def sma_columns_sql(rows_back, order: str = "ts, seq") -> str:
    frame = (f"PARTITION BY ticker ORDER BY {order} " + "ROWS BETWEEN {} PRECEDING AND CURRENT ROW").format
    return ", ".join(f"{exact_avg('bid_price', frame(rows_back(p)))} AS sma_{p}" for p in LAKE_SMA_PERIODS)


def _text_window(hours_back: int, hours_to: int) -> str:
    return (f"t.last_refreshed BETWEEN strftime(hi - INTERVAL {hours_back} HOUR, '%Y-%m-%d %H:%M:%S') "
            f"AND strftime(hi - INTERVAL {hours_to} HOUR, '%Y-%m-%d %H:%M:%S')")


def _hourly_run_sql(rows_back, hours_back: int = 2, hours_to: int = 0) -> str:
    return f"""
SELECT {LAKE_SELECT} FROM (
  SELECT *, {sma_columns_sql(rows_back)} FROM (
    SELECT t.*, {quote_time('t.last_refreshed')} AS ts FROM ticks t, bounds
    WHERE {_text_window(hours_back, hours_to)})
  WHERE ts BETWEEN (SELECT hi FROM bounds) - INTERVAL {hours_back} HOUR AND (SELECT hi FROM bounds) - INTERVAL {hours_to} HOUR)"""


HOURLY_LAKE_ETL_SQL = TICKS_CTE + f",\n{_NEWEST_HOUR}" + _hourly_run_sql(lambda p: p)

SMA_EXACT_N_SQL = TICKS_CTE + f",\n{_NEWEST_HOUR}" + _hourly_run_sql(lambda p: p - 1)

PARTITION_OVERWRITE_SQL = TICKS_CTE + f""",
{_NEWEST_HOUR},
run_b AS ({_hourly_run_sql(lambda p: p)}),
run_a AS ({_hourly_run_sql(lambda p: p, 3, 1)})
SELECT * FROM run_b
UNION ALL
SELECT * FROM run_a a WHERE NOT EXISTS (
  SELECT 1 FROM run_b b WHERE b.ticker = a.ticker AND b.date = a.date AND b.hour = a.hour)"""

HISTORY_CTE = f"""history AS (
  SELECT *, {sma_columns_sql(lambda p: p)} FROM (
    SELECT t.*, {quote_time('t.last_refreshed')} AS ts FROM ticks t) WHERE ts IS NOT NULL)"""

SMA_FULL_HISTORY_SQL = TICKS_CTE + f""",
{HISTORY_CTE}
SELECT {LAKE_SELECT}, seq FROM history"""

SMA_WITH_WARMUP_SQL = TICKS_CTE + f""",
{_NEWEST_HOUR},
{HISTORY_CTE}
SELECT {LAKE_SELECT} FROM history t, bounds
WHERE {_text_window(2, 0)} AND ts BETWEEN hi - INTERVAL 2 HOUR AND hi"""

LAKE_BACKFILL_SQL = TICKS_CTE + f""",
{HISTORY_CTE}
SELECT {LAKE_SELECT} FROM history"""

MOVING_AVERAGE_SQL = TICKS_CTE + f"""
SELECT ticker, last_refreshed, ts, bid_price AS value,
       {exact_avg('bid_price', 'PARTITION BY ticker ORDER BY ts, seq ROWS BETWEEN 10 PRECEDING AND CURRENT ROW')} AS sma
FROM (SELECT t.*, {quote_time('t.last_refreshed')} AS ts FROM ticks t) WHERE ts IS NOT NULL"""
