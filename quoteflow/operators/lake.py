"""The averages lake: tick rows plus four bid moving averages, by ticker/date/hour.

Writes use dynamic partition overwrite as a per-write option: a write
replaces exactly the (ticker, date, hour) partitions present in its rows
and leaves every other partition alone.  Reads always pass the declared
schema, so ``hour`` stays a two-digit string and ``date`` a DATE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from quoteflow.functions.timefmt import hour_text, parse_quote_time
from quoteflow.operators.averages import add_moving_averages, lake_sma_periods
from quoteflow.operators.series import DEFAULT_BUCKET_SECONDS
from quoteflow.schemas import LAKE_COLUMNS, LAKE_PARTITIONS, LAKE_SCHEMA
from quoteflow.session import stage, write_tasks


def with_quote_timestamp(ticks: DataFrame, out: str = "last_refreshed") -> DataFrame:
    """Replace (or add) the quote time as a UTC timestamp; unreadable -> null."""
    return ticks.withColumn(out, parse_quote_time("last_refreshed"))


def add_partition_columns(df: DataFrame, ts_col: str = "last_refreshed") -> DataFrame:
    """Add ``date`` and the two-digit ``hour`` of the quote time."""
    return df.withColumns({"date": F.to_date(F.col(ts_col)), "hour": hour_text(ts_col)})


def to_lake_rows(ticks: DataFrame, periods: list[int] | None = None, exact_n: bool = False,
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS, running_sums: bool = False) -> DataFrame:
    """Lake rows from tick rows: typed time, moving averages, partition columns.

    The averages run over exactly the given rows, per ticker in time order
    (ties by seq); rows whose time text is unreadable are left out.
    """
    typed = with_quote_timestamp(ticks).where(F.col("last_refreshed").isNotNull())
    averaged = add_moving_averages(typed, "bid_price", lake_sma_periods(periods),
                                   ["ticker"], "last_refreshed", "seq", exact_n=exact_n,
                                   bucket_seconds=bucket_seconds, running_sums=running_sums)
    return add_partition_columns(averaged).select(*LAKE_COLUMNS)


def write_lake(rows: DataFrame, path: str, partition_overwrite: str = "dynamic",
               columns: list[str] = LAKE_COLUMNS) -> None:
    """Write lake rows as Parquet partitioned by ticker, date and hour.

    ``partition_overwrite="dynamic"`` replaces only the partitions present
    in ``rows``; ``"static"`` replaces the whole lake.  The rows are staged,
    as they may come from the partitions that they replace.
    """
    (by_lake_partition(stage(rows.select(*columns)))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", partition_overwrite)
     .partitionBy(*LAKE_PARTITIONS)
     .parquet(path))


def by_lake_partition(rows: DataFrame) -> DataFrame:
    """Rows as they are written to the lake: each partition whole in one task, in time order.

    A partition costs a folder and a file, which takes longer than its rows.
    Hashing deals the partitions evenly to all tasks; ranges of equal row counts
    would leave thousands of partitions of rare tickers to one task.  A hot ticker
    is spread as well, hour by hour.
    """
    return (rows.repartition(write_tasks(rows.sparkSession), *LAKE_PARTITIONS)
            .sortWithinPartitions(*LAKE_PARTITIONS, "last_refreshed"))


def read_lake(spark: SparkSession, path: str, missing_ok: bool = False,
              schema: T.StructType = LAKE_SCHEMA) -> DataFrame:
    """Read the lake with its declared schema, columns in lake order."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    except AnalysisException:
        if not missing_ok:
            raise
        return spark.createDataFrame([], schema)


def partition_stats(lake: DataFrame) -> DataFrame:
    """One row per lake partition: row count and time range."""
    return (lake.groupBy(*LAKE_PARTITIONS)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.min("last_refreshed").alias("first_ts"),
                 F.max("last_refreshed").alias("last_ts")))


def latest_averages(lake: DataFrame) -> DataFrame:
    """Per ticker, the lake row with the greatest time, with bid and averages."""
    cols = ["last_refreshed", "bid_price", "sma_10", "sma_30", "sma_60", "sma_100"]
    return (lake.groupBy("ticker")
            .agg(F.max_by(F.struct(*cols), F.col("last_refreshed")).alias("_r"))
            .select("ticker", *[F.col(f"_r.{c}").alias(c) for c in cols]))
