"""What it costs to hold a currency pair: falls from a peak, swings from hour to hour, and the calmest mix."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.functions.duckdb_sql import TICKS_CTE, quote_time
from quoteflow.operators.reports import hourly_bid_range
from quoteflow.plans.lake import readable_ticks
from quoteflow.plans.markets import ROUNDING, hourly_returns
from quoteflow.plans.ticks import tick_rows
from quoteflow.session import ensure_utc, stage
from quoteflow.sources.tables import read_table

TAIL_RANK = 20  # value at risk is the return that one hour in 20 stays below


def deepest_falls(ticks: DataFrame) -> DataFrame:
    """Per ticker, the deepest fall from a peak: max_drawdown, peak_ts, trough_ts, recovered_ts.

    ``ticks`` has ticker, ts, seq and a positive bid_price.  The highest bid so
    far is carried from hour to hour in one row per hour, and single ticks are
    looked at only in the hours that hold the trough or reach the peak, so no
    task holds a ticker's whole history.  Times are null where the bid never fell.
    """
    rows = stage(ticks.select("ticker", F.date_trunc("hour", "ts").alias("hour"), F.struct("ts", "seq").alias("at"), "bid_price"))
    earlier = Window.partitionBy("ticker").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    # Tables of hours are staged, as joins would otherwise deal all ticks by ticker alone, as windows over hours do.
    carried = stage(rows.groupBy("ticker", "hour").agg(F.max("bid_price").alias("top")).select(
        "ticker", "hour", F.max("top").over(earlier).alias("before")))
    so_far = Window.partitionBy("ticker", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.greatest("before", F.max("bid_price").over(so_far))
    left = F.col("bid_price").cast("double") / F.col("peak").cast("double")
    seen = stage(rows.join(carried, ["ticker", "hour"]).withColumn("peak", peak).drop("before").withColumn("left", left))
    hours = stage(seen.groupBy("ticker", "hour").agg(F.min("left").alias("least"), F.max("bid_price").alias("top")))
    # Equal falls from different peaks may differ by rounding; the first one counts.
    almost = F.col("low") * (1 + ROUNDING)
    deep = stage(hours.withColumn("low", F.min("least").over(Window.partitionBy("ticker"))).where(F.col("least") <= almost)
                 .select("ticker", "hour", "low"))
    trough = stage(seen.join(deep, ["ticker", "hour"]).where(F.col("left") <= almost).groupBy("ticker").agg(
        F.min("low").alias("low"), F.min(F.struct("at", "peak")).alias("trough")))
    high = stage(hours.join(trough, "ticker").where(F.col("top") >= F.col("trough.peak")).select("ticker", "hour", "low", "trough"))
    top = F.col("bid_price") >= F.col("trough.peak")
    fell = F.col("low") < 1
    return (seen.drop("peak").join(high, ["ticker", "hour"]).groupBy("ticker", "low", "trough")
            .agg(F.min(F.when(top, F.col("at.ts"))).alias("peak_ts"),
                 F.min(F.when(top & (F.col("at") > F.col("trough.at")), F.col("at.ts"))).alias("recovered_ts"))
            .select("ticker", (1 - F.col("low")).alias("max_drawdown"), F.when(fell, F.col("peak_ts")).alias("peak_ts"),
                    F.when(fell, F.col("trough.at.ts")).alias("trough_ts"), F.when(fell, F.col("recovered_ts")).alias("recovered_ts")))


def return_risk(changes: DataFrame) -> DataFrame:
    """Per ticker, from its hourly returns: hours, volatility and value_at_risk."""
    ordered = F.array_sort(F.collect_list("change"))
    rank = F.ceil(F.count("*") / TAIL_RANK).cast("int")
    return changes.groupBy("ticker").agg(F.count("*").alias("hours"), F.stddev_samp("change").alias("volatility"),
                                         (0 - F.element_at(ordered, rank)).alias("value_at_risk"))


def risk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker: the deepest fall with its recovery, hourly volatility, and value at risk."""
    ensure_utc(spark)
    ticks = stage(tick_rows(spark, tables_dir))
    falls = deepest_falls(readable_ticks(ticks).where("bid_price > 0"))
    risk = return_risk(hourly_returns(hourly_bid_range(ticks)))
    return falls.join(risk, "ticker", "left").na.fill(0, ["hours"])


def hourly_prices(ticks: DataFrame) -> DataFrame:
    """Each coin's latest bid at every hour's end, without gaps: coin, hour_start, price.

    ``ticks`` has coin, ts, seq and bid_price.  Hours run from the first in which
    all coins have a price to the last with a tick of any.
    """
    last = stage(ticks.groupBy("coin", F.date_trunc("hour", "ts").alias("hour_start")).agg(
        F.max_by("bid_price", F.struct("ts", "seq")).cast("double").alias("price")))
    starts = last.groupBy("coin").agg(F.min("hour_start").alias("start"))
    ends = last.agg(F.max("hour_start").alias("end"))
    span = starts.join(ends)
    grid = span.select("coin", F.explode(F.expr("sequence(start, end, interval 1 hour)")).alias("hour_start"))
    so_far = Window.partitionBy("coin").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    filled = grid.join(last, ["coin", "hour_start"], "left").withColumn("price", F.last("price", True).over(so_far))
    return filled.join(starts.agg(F.max("start").alias("start"))).where("hour_start >= start").drop("start")


def calmest_weights(covariance: np.ndarray, gap: float = 1e-6) -> np.ndarray:
    """Weights of at least 0 with sum 1 whose variance is at most a share ``gap`` above the least possible.

    Each step moves weight from the holding that adds most to the variance to
    the one that adds least, as far as that helps.
    """
    scale = max(float(np.trace(covariance)), np.finfo(float).tiny)
    c = covariance / scale
    w = np.zeros(len(c))
    w[np.argmin(np.diag(c))] = 1.0
    while True:
        slope = c @ w
        to, held = int(np.argmin(slope)), np.flatnonzero(w > 0)
        away = int(held[np.argmax(slope[held])])
        # The variance lies at most twice this far above the least one.
        excess = w @ slope - slope[to]
        if excess <= max(gap / 2 * (w @ slope), 1e-15):
            return w / w.sum()
        curve = c[to, to] + c[away, away] - 2 * c[to, away]
        step = w[away] if curve <= 0 else min(w[away], (slope[away] - slope[to]) / curve)
        w[to] += step
        w[away] = 0.0 if step == w[away] else w[away] - step


def minimum_risk_mix(spark: SparkSession, tables_dir: str, base: str = "USD") -> DataFrame:
    """How to split money over the watched coins so that its value in ``base`` swings least from hour to hour.

    Only the coins' covariances, a row for every two coins of the watch list,
    reach the driver.
    """
    ensure_utc(spark)
    coins = (read_table(spark, tables_dir, "pair_watch").where(F.col("active") & (F.col("to_currency") == base))
             .select(F.col("from_currency").alias("coin")).distinct())
    ticks = readable_ticks(tick_rows(spark, tables_dir)).where((F.col("bid_price") > 0) & (F.col("to_currency_code") == base))
    prices = hourly_prices(ticks.withColumnRenamed("from_currency_code", "coin").join(coins, "coin", "left_semi"))
    before = F.lag("price").over(Window.partitionBy("coin").orderBy("hour_start"))
    changes = stage(prices.select("coin", "hour_start", (F.col("price") / before - 1).alias("change")).where("change is not null"))
    other = changes.select("hour_start", F.col("coin").alias("other"), F.col("change").alias("y"))
    pairs = (changes.join(other, "hour_start").groupBy("coin", "other")
             .agg(F.count("*").alias("hours"), F.covar_samp("change", "y").alias("c")).where("hours > 1").collect())
    names = sorted({r.coin for r in pairs})
    if not names:
        return spark.createDataFrame([], "from_currency string, weight double, total_volatility double")
    place = {name: i for i, name in enumerate(names)}
    covariance = np.zeros((len(names), len(names)))
    for r in pairs:
        covariance[place[r.coin], place[r.other]] = r.c
    weights = spark.createDataFrame([*zip(names, calmest_weights(covariance).tolist())], "coin string, weight double")
    total = (changes.join(weights, "coin").groupBy("hour_start").agg(F.sum(F.col("weight") * F.col("change")).alias("change"))
             .agg(F.stddev_samp("change").alias("total_volatility")))
    return weights.join(total).select(F.col("coin").alias("from_currency"), "weight", "total_volatility")


# DuckDB SQL stating what the job returns, over views named after the landed tables (tests only).
RISK_REPORT_SQL = TICKS_CTE + f""",
timed AS (SELECT ticker, seq, bid_price AS bid, {quote_time('last_refreshed')} AS ts FROM ticks WHERE bid_price IS NOT NULL),
t AS (SELECT *, row_number() OVER w AS n, max(bid) OVER w AS peak FROM timed WHERE ts IS NOT NULL AND bid > 0
      WINDOW w AS (PARTITION BY ticker ORDER BY ts, seq)),
low AS (SELECT ticker, min(bid::DOUBLE / peak::DOUBLE) AS low FROM t GROUP BY ticker),
trough AS (SELECT t.ticker, low, min(n) AS n, min(ts) AS trough_ts, arg_min(peak, n) AS peak FROM t JOIN low USING (ticker)
           WHERE bid::DOUBLE / peak::DOUBLE <= low * (1 + 1e-15) GROUP BY ALL),
falls AS (SELECT ticker, 1 - low AS max_drawdown, CASE WHEN low < 1 THEN min(ts) FILTER (t.bid >= x.peak) END AS peak_ts,
                 CASE WHEN low < 1 THEN trough_ts END AS trough_ts,
                 CASE WHEN low < 1 THEN min(ts) FILTER (t.bid >= x.peak AND t.n > x.n) END AS recovered_ts
          FROM t JOIN trough x USING (ticker) GROUP BY ticker, low, trough_ts),
hours AS (SELECT ticker, date_trunc('hour', ts) AS h, arg_max(bid, (ts, seq))::DOUBLE AS bid FROM timed
          WHERE ts IS NOT NULL GROUP BY ALL),
r AS (SELECT a.ticker, a.bid / b.bid - 1 AS r FROM hours a JOIN hours b ON b.ticker = a.ticker AND b.h = a.h - INTERVAL 1 HOUR
      WHERE a.bid > 0 AND b.bid > 0),
risk AS (SELECT ticker, count(*) AS hours, CASE WHEN count(*) > 1 THEN stddev_samp(r) END AS volatility,
                0 - list_sort(list(r))[(count(*) + 19) // 20] AS value_at_risk FROM r GROUP BY ticker)
SELECT falls.*, coalesce(hours, 0) AS hours, volatility, value_at_risk FROM falls LEFT JOIN risk USING (ticker)"""
