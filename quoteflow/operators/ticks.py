"""The keyed tick table: last arrival wins per (ticker, last_refreshed).

The key is the ticker and the quote-time *text*; two spellings of one
instant are two keys.  The row kept for a key is the whole message with
the highest ``seq`` (the broker's arrival order), whatever its event time,
so late or retried messages replace the row.

Stored layout: Parquet partitioned by ``date`` (calendar date of the
quote time, null when unreadable) and ``spelling`` (``padded`` for the
canonical ``yyyy-MM-dd HH:mm:ss`` text, ``other`` otherwise).  The second
level keeps text-range scans exact *and* prunable: a padded text lies in
a text range only if its date does, and the few odd spellings are kept
apart so a scan can always include them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from quoteflow.functions.timefmt import is_padded_time, parse_quote_time
from quoteflow.operators.joins import touched_partitions
from quoteflow.schemas import TICK_COLUMNS, TICK_SCHEMA
from quoteflow.session import stage, write_tasks

TICK_KEY = ["ticker", "last_refreshed"]
TICK_TABLE_COLUMNS = TICK_COLUMNS + ["seq", "date"]
SPELLING = "spelling"
TICK_PARTITIONS = ["date", SPELLING]
STORED_TICK_SCHEMA = T.StructType([*TICK_SCHEMA.fields, T.StructField(SPELLING, T.StringType())])


def latest_per_key(df: DataFrame, keys: list[str], order: str = "seq",
                   columns: list[str] | None = None) -> DataFrame:
    """Keep, per key, the whole row with the greatest ``order`` (nulls lowest).

    ``max_by`` is an ordinary aggregate: its partial step runs before the
    shuffle, so a key holding a large share of the rows is reduced on the
    map side instead of gathered on one task.
    """
    columns = columns or [c for c in df.columns if c not in keys]
    rank = F.coalesce(F.col(order), F.lit(-(2 ** 63)))
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*[F.col(c) for c in columns]), rank).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in columns]))


def with_tick_date(df: DataFrame) -> DataFrame:
    """Add ``date``: calendar date of the quote time, null if unreadable."""
    return df.withColumn("date", F.to_date(parse_quote_time("last_refreshed")))


def build_tick_table(messages: DataFrame) -> DataFrame:
    """Tick rows from decoded messages: last arrival per (ticker, time text).

    Copies of one seq are identical, so ``messages`` need not be
    de-duplicated first: the highest seq picks the same row either way.
    """
    latest = latest_per_key(messages.select(*TICK_COLUMNS, "seq"), TICK_KEY)
    return with_tick_date(latest).select(*TICK_TABLE_COLUMNS)


def tick_layout(ticks: DataFrame) -> DataFrame:
    """Add the storage-only ``spelling`` partition column."""
    return ticks.withColumn(
        SPELLING, F.when(is_padded_time("last_refreshed"), F.lit("padded")).otherwise(F.lit("other")))


def write_ticks(ticks: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store ticks partitioned by date (and spelling), sorted by key within files.

    Range partitioning on (partition columns, key) balances the write tasks
    by sampling, so a hot ticker or day is split across tasks, and each task
    writes few, sorted files.  ``overwrite`` replaces only the partitions
    present in ``ticks``.
    """
    order = [*TICK_PARTITIONS, *TICK_KEY]
    (stage(tick_layout(ticks))
     .repartitionByRange(write_tasks(ticks.sparkSession), *order)
     .sortWithinPartitions(*order)
     .write.mode(mode)
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*TICK_PARTITIONS)
     .parquet(path))


def read_ticks(spark: SparkSession, path: str, missing_ok: bool = False) -> DataFrame:
    """Read a stored tick table with its declared schema (date stays a DATE)."""
    try:
        return spark.read.schema(STORED_TICK_SCHEMA).parquet(path)
    except AnalysisException:
        if not missing_ok:
            raise
        return spark.createDataFrame([], STORED_TICK_SCHEMA)


def append_ticks(ticks: DataFrame, path: str, file_rows: int) -> None:
    """Add batches of tick rows, told apart by ``batch``, without rewriting any stored row.

    Files hold at most ``file_rows`` rows in the order of the batches.
    ``current_ticks`` then finds the highest seq per key.  ``upsert_ticks``
    merges the partitions that it touches, so an occasional call compacts them.
    """
    columns = [*TICK_TABLE_COLUMNS, "batch"]
    (tick_layout(ticks.select(*columns)).repartitionByRange("batch").sortWithinPartitions(*TICK_PARTITIONS, "batch", "seq")
     .write.mode("append").option("maxRecordsPerFile", file_rows).partitionBy(*TICK_PARTITIONS).parquet(path))


def current_ticks(spark: SparkSession, path: str, missing_ok: bool = False) -> DataFrame:
    """One row per key of a table that batches were appended to: the highest seq."""
    return latest_per_key(read_ticks(spark, path, missing_ok).select(*TICK_TABLE_COLUMNS), TICK_KEY).select(
        *TICK_TABLE_COLUMNS)


def upsert_ticks(spark: SparkSession, new_ticks: DataFrame, path: str) -> None:
    """Merge tick rows into the stored table: highest seq per key wins.

    Only the (date, spelling) partitions that the new rows touch are read
    (pruned statically by their values), merged and rewritten; all others
    stay as they are.  A key always lives
    in one partition (both columns derive from its time text), so merging
    per touched partition is exact.  Re-applying the same rows, or applying
    them in several batches, gives the same table.  Single writer only:
    the partition swap is not atomic, so keep the log for rebuilds.
    Read the table again afterwards; the files this plan read are replaced.
    """
    try:
        existing = read_ticks(spark, path)
    except AnalysisException:
        # A new table: the incoming rows are already one per key.
        write_ticks(new_ticks.select(*TICK_TABLE_COLUMNS), path)
        return
    # Staged once: the touched partitions and the merge both read it.
    incoming = stage(tick_layout(new_ticks.select(*TICK_TABLE_COLUMNS)))
    touched = touched_partitions(incoming, TICK_PARTITIONS)
    if touched is None:
        return
    current = existing.where(touched)
    merged = latest_per_key(
        current.unionByName(incoming).select(*TICK_TABLE_COLUMNS), TICK_KEY,
        columns=[c for c in TICK_TABLE_COLUMNS if c not in TICK_KEY])
    write_ticks(merged.select(*TICK_TABLE_COLUMNS), path)


def tick_text_range(ticks: DataFrame, lo: str, hi: str) -> DataFrame:
    """Ticks whose time text lies in [lo, hi], compared as text, both ends included."""
    return ticks.where(F.col("last_refreshed").between(F.lit(lo), F.lit(hi)))


def scan_tick_range(spark: SparkSession, path: str, lo: str, hi: str) -> DataFrame:
    """Range scan of the stored tick table with a derived partition predicate.

    Catalyst cannot derive a partition filter from a text filter, so this
    adds one: padded texts in [lo, hi] have dates in [date(lo), date(hi)];
    odd spellings and unreadable times are always read (they are few).
    """
    ticks = read_ticks(spark, path)
    d_lo, d_hi = lo[:10], hi[:10]
    partition_filter = (
        (F.col(SPELLING) == "other") | F.col("date").isNull()
        | F.col("date").between(F.lit(d_lo).cast("date"), F.lit(d_hi).cast("date")))
    return tick_text_range(ticks.where(partition_filter), lo, hi).select(*TICK_TABLE_COLUMNS)
