"""Market questions over the tick history: cross rates, co-movement, and a test of the averages as a signal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.functions.duckdb_sql import TICKS_CTE, quote_time
from quoteflow.operators.reports import hourly_bid_range
from quoteflow.operators.series import number_series, rolling_over_series
from quoteflow.operators.ticks import read_ticks
from quoteflow.plans.lake import HISTORY_CTE, averaged_history, readable_ticks
from quoteflow.plans.ticks import store_tick_table, tick_rows
from quoteflow.session import ensure_utc, stage

# Returns that differ by less than this share of the price ratio differ by rounding alone.
ROUNDING = 1e-15


def cross_rates(ticks: DataFrame) -> DataFrame:
    """Each tick of a pair A/B next to the rate that A/C and B/C imply, for every such currency C.

    ``ticks`` has seq, both codes, ts and a positive bid_price.  Of A/C and
    B/C the latest tick up to ts counts, however old.  The search runs inside
    single hours; the last ticks of earlier hours are carried forward from one
    row per hour, so no task holds a pair's whole history.
    """
    ticks = ticks.select("seq", F.col("from_currency_code").alias("a"), F.col("to_currency_code").alias("b"),
                         "ts", F.col("bid_price").alias("bid"))
    pairs = ticks.select("a", "b").distinct()
    base = pairs.select(F.col("a"), F.col("b").alias("c"))
    quote = pairs.select(F.col("a").alias("b"), F.col("b").alias("c"))
    routes = stage(pairs.join(base, "a").where("c <> a and c <> b").join(quote, ["b", "c"]).select("a", "b", "c"))

    leg = F.struct("ts", "seq", "bid")
    none = F.lit(None).cast("struct<ts: timestamp, seq: bigint, bid: decimal(38,18)>")

    def events(rows: DataFrame, keys: list[str], role: int) -> DataFrame:
        named = rows.select(F.col("a").alias(keys[0]), F.col("b").alias(keys[1]), "ts", "seq", "bid")
        return named.join(routes, keys).select(
            "a", "b", "c", F.date_trunc("hour", "ts").alias("hour"), "ts", "seq", "bid", F.lit(role).alias("role"),
            (leg if role == 0 else none).alias("base"), (leg if role == 1 else none).alias("quote"))

    route = ["a", "b", "c"]
    rows = stage(events(ticks, ["a", "c"], 0).union(events(ticks, ["b", "c"], 1)).union(events(ticks, ["a", "b"], 2)))
    earlier = Window.partitionBy(*route).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*route, "hour").agg(F.max("base").alias("base"), F.max("quote").alias("quote")).select(
        *route, "hour", F.last("base", True).over(earlier).alias("old_base"),
        F.last("quote", True).over(earlier).alias("old_quote"))
    so_far = Window.partitionBy(*route, "hour").orderBy("ts", "role", "seq").rowsBetween(Window.unboundedPreceding, 0)
    # Both legs sort before the tick that they are compared with; of one time the higher seq comes last.
    seen = rows.withColumns({"base": F.last("base", True).over(so_far), "quote": F.last("quote", True).over(so_far)})
    found = (seen.where("role = 2").join(carried, [*route, "hour"])
             .withColumns({"base": F.coalesce("base", "old_base"), "quote": F.coalesce("quote", "old_quote")})
             .where("base is not null and quote is not null"))
    implied = F.col("base.bid").cast("double") / F.col("quote.bid").cast("double")
    oldest = F.least("base.ts", "quote.ts")
    return found.select(
        "seq", F.col("a").alias("from_currency_code"), F.col("b").alias("to_currency_code"),
        F.col("c").alias("via_currency"), "ts", F.col("bid").alias("bid_price"), implied.alias("implied_bid"),
        (F.col("bid").cast("double") / implied).alias("ratio"),
        F.floor((F.unix_micros("ts") - F.unix_micros(oldest)) / 1_000_000).cast("long").alias("age_seconds"))


def cross_rate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each quoted cross rate with the one implied through a third currency."""
    ensure_utc(spark)
    return cross_rates(stage(readable_ticks(tick_rows(spark, tables_dir)).where("bid_price > 0")))


def hourly_returns(bars: DataFrame) -> DataFrame:
    """Per ticker and hour, the last bid's change since exactly one hour earlier: ticker, hour_start, change."""
    bids = bars.where("last_bid > 0").select("ticker", "hour_start", F.col("last_bid").cast("double").alias("bid"))
    before = Window.partitionBy("ticker").orderBy("hour_start")
    follows = F.lag("hour_start").over(before) == F.col("hour_start") - F.expr("INTERVAL 1 HOUR")
    change = F.when(follows, F.col("bid") / F.lag("bid").over(before) - 1)
    return bids.select("ticker", "hour_start", change.alias("change")).where("change is not null")


def return_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of the hourly bid changes of every two tickers with two common hours or more.

    Ticks are first reduced to one row per ticker and hour.  The correlation is
    null where one of the two always changed alike.
    """
    ensure_utc(spark)
    changes = stage(hourly_returns(hourly_bid_range(tick_rows(spark, tables_dir))))
    a = changes.select("hour_start", F.col("ticker").alias("ticker_a"), F.col("change").alias("x"))
    b = changes.select("hour_start", F.col("ticker").alias("ticker_b"), F.col("change").alias("y"))

    def varies(c: str):
        return F.max(c) - F.min(c) > ROUNDING * F.greatest(F.lit(1.0), F.max(c) + 1)

    # F.corr divides by zero, and so ends the job, where one of the two always changed exactly alike.
    ratio = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    found = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio))
    return (a.join(b, "hour_start").where("ticker_a < ticker_b").groupBy("ticker_a", "ticker_b")
            .agg(F.count("*").alias("hours"), F.when(varies("x") & varies("y"), found).alias("correlation"))
            .where("hours >= 2"))


def crossover_trades(history: DataFrame) -> DataFrame:
    """One trade per stretch of ticks whose sma_10 lies above sma_100.

    ``history`` has ticker, last_refreshed (timestamp), seq, both prices and the
    averages.  Ticks without two positive prices are left out.  Changes of
    state alternate between entry and exit, so a change's number within its
    ticker tells the trade that it belongs to.
    """
    rows = stage(history.where("bid_price > 0 and ask_price > 0").select(
        "ticker", "last_refreshed", "seq", "bid_price", "ask_price",
        F.coalesce(F.col("sma_10") > F.col("sma_100"), F.lit(False)).alias("up")))
    order = [F.col("last_refreshed"), F.col("seq")]
    numbered = number_series(rows, ["ticker"], order, "last_refreshed")
    linked = rolling_over_series(numbered, ["ticker"], "position", 1,
                                 lambda w: {"was_up": F.coalesce(F.lag("up").over(w), F.lit(False))})
    changes = stage(linked.where("up <> was_up").drop("position", "was_up"))
    trades = number_series(changes, ["ticker"], order, "last_refreshed")

    def at(column: str, entry: bool):
        return F.max(F.when(F.col("up") if entry else ~F.col("up"), F.col(column)))

    return (trades.groupBy("ticker", F.floor((F.col("position") + 1) / 2).alias("trade"))
            .agg(at("seq", True).alias("entry_seq"), at("last_refreshed", True).alias("entry_ts"),
                 at("ask_price", True).alias("entry_ask"), at("last_refreshed", False).alias("exit_ts"),
                 at("bid_price", False).alias("exit_bid")).drop("trade")
            .withColumn("growth", F.col("exit_bid").cast("double") / F.col("entry_ask").cast("double")))


def sma_crossover_backtest(spark: SparkSession, tables_dir: str, tick_path: str | None = None) -> DataFrame:
    """Trades that buy when the 10-tick average rises above the 100-tick one and sell when it no longer is."""
    ensure_utc(spark)
    tick_path = tick_path or store_tick_table(spark, tables_dir)
    return crossover_trades(averaged_history(read_ticks(spark, tick_path)))


def hourly_conversions(ticks: DataFrame) -> DataFrame:
    """Per hour and direction between two quoted currencies, the best rate: hour_start, a, b, rate.

    Of each pair the latest tick of the hour counts.  It converts at its bid,
    and back at 1 divided by its ask.
    """
    fit = ticks.where("bid_price > 0 and ask_price > 0 and from_currency_code <> to_currency_code")
    latest = fit.groupBy(F.date_trunc("hour", "ts").alias("hour_start"), "from_currency_code", "to_currency_code").agg(
        F.max_by(F.struct("bid_price", "ask_price"), F.struct("ts", "seq")).alias("t"))
    there = latest.select("hour_start", F.col("from_currency_code").alias("a"), F.col("to_currency_code").alias("b"),
                          F.col("t.bid_price").cast("double").alias("rate"))
    back = latest.select("hour_start", F.col("to_currency_code").alias("a"), F.col("from_currency_code").alias("b"),
                         (1 / F.col("t.ask_price").cast("double")).alias("rate"))
    return there.union(back).groupBy("hour_start", "a", "b").agg(F.max("rate").alias("rate"))


def chain_conversions(direct: DataFrame) -> DataFrame:
    """Best rate over the shortest chains between any two currencies of an hour, of whatever length.

    With all chains of up to n conversions known, those of up to 2n are made of
    one of exactly n and a known one, so few passes reach even long chains.
    """
    key = ["hour_start", "a", "b"]
    found = stage(direct.withColumn("conversions", F.lit(1)))
    length = 1
    while True:
        first = found.where(F.col("conversions") == length).select(
            "hour_start", "a", F.col("b").alias("middle"), F.col("rate").alias("first_rate"))
        rest = found.withColumnRenamed("a", "middle")
        longer = stage(
            first.join(rest, ["hour_start", "middle"]).where("a <> b").groupBy(*key).agg(
                F.max(F.struct((-F.col("conversions")).alias("less"), (F.col("first_rate") * F.col("rate")).alias("rate")))
                .alias("best"))
            .join(found, key, "left_anti")
            .select(*key, "best.rate", (length - F.col("best.less")).cast("int").alias("conversions")))
        if longer.isEmpty():
            return found
        found = found.unionByName(longer)
        length *= 2


def conversion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly rates between any two currencies that a chain of quotes connects."""
    ensure_utc(spark)
    found = chain_conversions(hourly_conversions(readable_ticks(tick_rows(spark, tables_dir))))
    return found.select("hour_start", F.col("a").alias("from_currency"), F.col("b").alias("to_currency"), "conversions", "rate")


# DuckDB SQL stating what the jobs return, over views named after the landed tables (tests only).
CROSS_RATE_CHECK_SQL = TICKS_CTE + f""",
t AS (SELECT seq, from_currency_code AS a, to_currency_code AS b, bid_price AS bid,
             {quote_time('last_refreshed')} AS ts FROM ticks WHERE bid_price > 0),
legs AS (SELECT a, b, ts, arg_max(bid, seq) AS bid FROM t WHERE ts IS NOT NULL GROUP BY a, b, ts),
q AS (SELECT t.*, p.c FROM t JOIN (SELECT DISTINCT a, b AS c FROM t) p ON p.a = t.a
      WHERE ts IS NOT NULL AND p.c <> t.a AND p.c <> t.b)
SELECT q.seq, q.a AS from_currency_code, q.b AS to_currency_code, q.c AS via_currency, q.ts, q.bid AS bid_price,
       x.bid::DOUBLE / y.bid::DOUBLE AS implied_bid,
       q.bid::DOUBLE / (x.bid::DOUBLE / y.bid::DOUBLE) AS ratio,
       epoch(q.ts)::BIGINT - epoch(least(x.ts, y.ts))::BIGINT AS age_seconds
FROM q ASOF JOIN legs x ON x.a = q.a AND x.b = q.c AND q.ts >= x.ts
       ASOF JOIN legs y ON y.a = q.b AND y.b = q.c AND q.ts >= y.ts"""

RETURN_CORRELATION_SQL = TICKS_CTE + f""",
t AS (SELECT *, {quote_time('last_refreshed')} AS ts FROM ticks WHERE bid_price IS NOT NULL),
h AS (SELECT ticker, date_trunc('hour', ts) AS hour, arg_max(bid_price, struct_pack(a := ts, b := seq)) AS bid
      FROM t WHERE ts IS NOT NULL GROUP BY ALL HAVING bid > 0),
r AS (SELECT h.ticker, h.hour, h.bid::DOUBLE / p.bid::DOUBLE - 1 AS change
      FROM h JOIN h p ON p.ticker = h.ticker AND p.hour = h.hour - INTERVAL 1 HOUR)
SELECT x.ticker AS ticker_a, y.ticker AS ticker_b, count(*) AS hours,
       CASE WHEN min(x.change) < max(x.change) AND min(y.change) < max(y.change)
            THEN corr(x.change, y.change) END AS correlation
FROM r x JOIN r y ON x.hour = y.hour AND x.ticker < y.ticker GROUP BY ALL HAVING count(*) >= 2"""

SMA_CROSSOVER_BACKTEST_SQL = TICKS_CTE + f""",
{HISTORY_CTE},
s AS (SELECT *, coalesce(sma_10 > sma_100, false) AS up FROM history WHERE bid_price > 0 AND ask_price > 0),
l AS (SELECT *, coalesce(lag(up) OVER (PARTITION BY ticker ORDER BY ts, seq), false) AS was_up FROM s),
c AS (SELECT *, lead(ts) OVER w AS exit_ts, lead(bid_price) OVER w AS exit_bid FROM l WHERE up <> was_up
      WINDOW w AS (PARTITION BY ticker ORDER BY ts, seq))
SELECT ticker, seq AS entry_seq, ts AS entry_ts, ask_price AS entry_ask, exit_ts, exit_bid,
       exit_bid::DOUBLE / ask_price::DOUBLE AS growth FROM c WHERE up"""

CONVERSION_RATES_SQL = TICKS_CTE.replace("WITH ", "WITH RECURSIVE ", 1) + f""",
latest AS (SELECT date_trunc('hour', ts) AS h, a, b, arg_max(bid, (ts, seq)) AS bid, arg_max(ask, (ts, seq)) AS ask
  FROM (SELECT {quote_time('last_refreshed')} AS ts, seq, from_currency_code AS a, to_currency_code AS b,
               bid_price::DOUBLE AS bid, ask_price::DOUBLE AS ask FROM ticks WHERE bid_price > 0 AND ask_price > 0)
  WHERE ts IS NOT NULL AND a <> b GROUP BY ALL),
direct AS (SELECT h, a, b, max(rate) AS rate FROM (
  SELECT h, a, b, bid AS rate FROM latest UNION ALL SELECT h, b, a, 1 / ask FROM latest) GROUP BY ALL),
chains AS (
  SELECT h, a, b, rate, 1 AS n, [a, b] AS seen FROM direct
  UNION ALL
  SELECT c.h, c.a, d.b, c.rate * d.rate, n + 1, list_append(seen, d.b)
  FROM chains c JOIN direct d ON d.h = c.h AND d.a = c.b WHERE NOT list_contains(seen, d.b))
SELECT h AS hour_start, a AS from_currency, b AS to_currency, n AS conversions, max(rate) AS rate
FROM (SELECT *, min(n) OVER (PARTITION BY h, a, b) AS least FROM chains) WHERE n = least GROUP BY ALL"""
