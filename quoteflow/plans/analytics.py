"""Ad hoc SQL over the stored tables, and a bid-direction forecast.

``lake_sql`` puts the tick table and the averages lake in the catalog so
analysts can query stored quotes and averages with ``spark.sql``.
``bid_trend_forecast`` learns, from hourly snapshots of each ticker's bid
and its four moving averages, whether the bid rises over the next hour;
it is trained with Spark ML on all but the most recent day and scored on
that held-out day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.functions.timefmt import floor_hour, ts_literal
from quoteflow.operators.averages import add_moving_averages
from quoteflow.operators.lake import write_lake
from quoteflow.operators.ticks import STORED_TICK_SCHEMA, TICK_PARTITIONS, read_ticks
from quoteflow.plans.lake import backfill_rows, readable_ticks
from quoteflow.plans.ticks import store_tick_table
from quoteflow.schemas import LAKE_PARTITIONS, LAKE_SCHEMA, LAKE_SMA_PERIODS
from quoteflow.session import ensure_utc, scratch_path
from quoteflow.sources.catalog import register_table

# Per ticker: stored ticks next to the lake's coverage and latest averages.
TICKER_OVERVIEW_SQL = """
SELECT t.ticker, t.ticks, t.first_time, t.last_time,
       COALESCE(l.lake_rows, 0) AS lake_rows, l.lake_first, l.lake_last, l.avg_sma_100
FROM (SELECT ticker, COUNT(*) AS ticks, MIN(last_refreshed) AS first_time,
             MAX(last_refreshed) AS last_time
      FROM ticks GROUP BY ticker) t
LEFT JOIN (SELECT ticker, COUNT(*) AS lake_rows, MIN(last_refreshed) AS lake_first,
                  MAX(last_refreshed) AS lake_last, AVG(sma_100) AS avg_sma_100
           FROM lake GROUP BY ticker) l
ON t.ticker = l.ticker
"""


def register_tables(spark: SparkSession, tick_path: str, lake_path: str,
                    ticks_name: str = "ticks", lake_name: str = "lake") -> None:
    """Put the stored tick table and lake in the catalog, where all sessions can query them."""
    register_table(spark, ticks_name, tick_path, STORED_TICK_SCHEMA, TICK_PARTITIONS)
    register_table(spark, lake_name, lake_path, LAKE_SCHEMA, LAKE_PARTITIONS)


def lake_sql(spark: SparkSession, tables_dir: str, query: str = TICKER_OVERVIEW_SQL,
             work_path: str | None = None) -> DataFrame:
    """Build the tick table and the lake over its whole history, register both, run ``query``."""
    ensure_utc(spark)
    work_path = work_path or scratch_path(spark, "sql")
    tick_path = store_tick_table(spark, tables_dir, f"{work_path}/ticks")
    first, last = readable_ticks(read_ticks(spark, tick_path)).agg(F.min("ts"), F.max("ts")).first()
    if first:
        rows = backfill_rows(spark, tick_path, floor_hour(first), floor_hour(last) + dt.timedelta(hours=1))
        write_lake(rows, f"{work_path}/lake")
    register_tables(spark, tick_path, f"{work_path}/lake")
    return spark.sql(query)


FEATURES = ["gap_10", "gap_30", "gap_60", "gap_100", "ret_1h"]


def hourly_snapshots(ticks: DataFrame) -> DataFrame:
    """Per ticker and hour: the hour's last bid with its four moving averages.

    Averages run over each ticker's whole history (ordered by time, then
    seq); the label says whether the next hour's last bid is higher, and is
    null where the next hour has no ticks.
    """
    periods = {f"sma_{p}": p for p in LAKE_SMA_PERIODS}
    averaged = add_moving_averages(ticks.where(F.col("bid_price").isNotNull()), "bid_price",
                                   periods, ["ticker"], "ts", "seq")
    cols = ["ts", "bid_price", *periods]
    hourly = (averaged.groupBy("ticker", F.date_trunc("hour", "ts").alias("hour_start"))
              .agg(F.max_by(F.struct(*cols), F.struct("ts", "seq")).alias("_s"))
              .select("ticker", "hour_start",
                      *[F.col(f"_s.{c}").cast("double").alias(c) for c in cols if c != "ts"]))
    w = Window.partitionBy("ticker").orderBy("hour_start")
    feats = hourly.select(
        "ticker", "hour_start", F.col("bid_price").alias("last_bid"),
        *[(F.try_divide(F.col("bid_price"), F.col(f"sma_{p}")) - 1).alias(f"gap_{p}")
          for p in LAKE_SMA_PERIODS],
        (F.try_divide(F.col("bid_price"), F.lag("bid_price").over(w)) - 1).alias("ret_1h"),
        F.when(F.lead("hour_start").over(w) == F.col("hour_start") + F.expr("INTERVAL 1 HOUR"),
               F.lead("bid_price").over(w)).alias("next_bid"))
    return feats.withColumn(
        "label", F.when(F.col("next_bid").isNotNull(),
                        (F.col("next_bid") > F.col("last_bid")).cast("double")))


def bid_trend_forecast(spark: SparkSession, tables_dir: str, holdout_hours: int = 24,
                       tick_path: str | None = None) -> DataFrame:
    """Forecast each ticker's next-hour bid direction from bid and moving averages.

    Returns one row per ticker: its latest hour, the probability that the
    bid rises over the next hour, the forecast direction, and the model's
    accuracy on the held-out last ``holdout_hours`` (next to the accuracy
    of always guessing the majority direction).
    """
    ensure_utc(spark)
    tick_path = tick_path or store_tick_table(spark, tables_dir)
    ticks = readable_ticks(read_ticks(spark, tick_path))
    # Staged once: training, scoring and the forecast all read the snapshots.
    snaps_path = scratch_path(spark, "snapshots")
    hourly_snapshots(ticks).na.fill(0.0, subset=FEATURES).write.mode("overwrite").parquet(snaps_path)
    snaps = spark.read.parquet(snaps_path)
    newest = snaps.agg(F.max("hour_start").alias("h")).first()["h"] or dt.datetime(1970, 1, 1)
    split = newest - dt.timedelta(hours=holdout_hours)
    labelled = snaps.where(F.col("label").isNotNull())
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    train = assembler.transform(labelled.where(F.col("hour_start") < ts_literal(split)))
    test = assembler.transform(labelled.where(F.col("hour_start") >= ts_literal(split)))
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(train)
    scored = model.transform(test)
    majority = train.agg(F.avg("label").alias("p")).first()["p"] or 0.0
    guess = 1.0 if majority >= 0.5 else 0.0
    quality = scored.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
        F.avg((F.col("label") == F.lit(guess)).cast("double")).alias("base"),
        F.count(F.lit(1)).alias("n")).first()
    latest = (snaps.groupBy("ticker").agg(F.max("hour_start").alias("hour_start"))
              .join(snaps, ["ticker", "hour_start"]))
    forecast = model.transform(assembler.transform(latest))
    return forecast.select(
        "ticker", "hour_start", "last_bid",
        vector_to_array("probability")[1].alias("p_up"),
        F.when(F.col("prediction") >= 1.0, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
        F.lit(quality["acc"]).cast("double").alias("holdout_accuracy"),
        F.lit(quality["base"]).cast("double").alias("majority_accuracy"),
        F.lit(quality["n"]).cast("long").alias("holdout_rows"))
