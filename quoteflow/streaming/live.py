"""Continuous queries over the quote stream and their live result tables.

``register_stream_table`` declares the nine-column typed table over the
JSON messages (prices as 32-bit floats, no key, no event-time attribute)
as a temporary view, so continuous SQL can run against it:

    SELECT DISTINCT last_refreshed, bid_price FROM quote_stream
    WHERE last_refreshed >= '2023-06-06 23:00:00'

Results are kept in tables refreshed by each trigger (every second by
default), readable while the query runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteflow.functions.timefmt import parse_quote_time
from quoteflow.operators.messages import parse_messages, stream_table_rows
from quoteflow.session import keep_state_on_disk
from quoteflow.sources.log import delete_paths, is_complete
from quoteflow.streaming.sources import log_stream

LIVE_REFRESH = {"processingTime": "1 second"}
STREAM_VIEW = "quote_stream"
BOARD_VERSIONS = 60  # a reader has this many refreshes to finish with the version it began to read
BOARD_SCHEMA = ("ticker string, last_refreshed string, ts timestamp, bid_price decimal(38,18), "
                "ask_price decimal(38,18), seq long, version long")

# The continuous distinct-bids query, over the declared stream view.
DISTINCT_BIDS_SQL = ("SELECT DISTINCT last_refreshed, bid_price FROM {view} "
                     "WHERE last_refreshed >= '{cutoff}'")


def register_stream_table(spark: SparkSession, archive_path: str | None, view: str = STREAM_VIEW,
                          max_files_per_trigger: int | None = None, source: dict | None = None) -> DataFrame:
    """Declare the typed stream table over the log, read from its oldest record.

    The archive holds each seq once, so the stream keeps no state for them.
    ``source`` (format and options) names another stream than the archive.
    """
    rows = stream_table_rows(log_stream(spark, archive_path, max_files_per_trigger, **(source or {})), dedupe=False)
    rows.createOrReplaceTempView(view)
    return rows


def distinct_bids_stream(spark: SparkSession, view: str = STREAM_VIEW,
                         cutoff: str = "2023-06-06 23:00:00") -> DataFrame:
    """Each distinct (last_refreshed, bid) at or after the cutoff, emitted once.

    There is no watermark: state keeps every pair, and a late message still
    adds its pair.  Runs in append mode (streaming DISTINCT as a
    de-duplication), so every emitted row is final.
    """
    rows = spark.table(view).where(F.col("last_refreshed") >= F.lit(cutoff))
    return rows.select("last_refreshed", "bid_price").dropDuplicates(["last_refreshed", "bid_price"])


def distinct_bids_watermarked(spark: SparkSession, view: str = STREAM_VIEW,
                              cutoff: str = "2023-06-06 23:00:00",
                              delay: str = "2 hours") -> DataFrame:
    """The distinct query with an event-time watermark that bounds its state.

    Event time is the quote time read as UTC; rows whose time is unreadable
    or older than the watermark (max event time seen minus ``delay``) are
    dropped, and state for pairs behind the watermark is evicted.
    """
    rows = (spark.table(view).where(F.col("last_refreshed") >= F.lit(cutoff))
            .withColumn("event_ts", parse_quote_time("last_refreshed"))
            .where(F.col("event_ts").isNotNull())
            .withWatermark("event_ts", delay))
    return (rows.dropDuplicatesWithinWatermark(["last_refreshed", "bid_price"])
            .select("last_refreshed", "bid_price"))


def live_table_writer(table_path: str) -> Callable[[DataFrame, int], None]:
    """Adds the rows of one trigger to a live table; see ``read_live_table``.

    Every trigger writes one part, and a part takes in the parts before it that
    hold as many triggers as itself, as carries do in binary counting.  After n
    triggers the table consists of at most log2(n) + 1 parts, each row was
    copied as often at most, and a part never changes once it is written.
    Parts that were taken in are removed some triggers later, if this run wrote them.
    """
    written: list[int] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows, now = batch, live_parts(batch_id)
        for part in live_parts(batch_id - 1):
            if part not in now:
                rows = rows.unionByName(batch.sparkSession.read.schema(batch.schema).parquet(_part(table_path, part)))
        rows.write.mode("overwrite").parquet(_part(table_path, batch_id))
        written.append(batch_id)
        for part in [p for p in written if p < batch_id - BOARD_VERSIONS and p not in now]:
            written.remove(part)
            delete_paths(batch.sparkSession, [_part(table_path, part)])

    return publish


def start_live_table(result: DataFrame, table_path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Append a continuous result to a table, refreshed each trigger; see ``live_table_writer``."""
    keep_state_on_disk(result.sparkSession)
    return (result.writeStream.foreachBatch(live_table_writer(table_path)).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(**(trigger or LIVE_REFRESH)).start())


def _part(table_path: str, number: int) -> str:
    return f"{table_path}/live_part={number}"


def live_parts(last: int) -> list[int]:
    """The parts that make up a live table after trigger ``last``, one for each 1 in the count of triggers."""
    parts, count = [], last + 1
    while count:
        parts.append(count - 1)
        count &= count - 1
    return parts


def read_live_table(spark: SparkSession, table_path: str) -> DataFrame:
    """All rows of a live table as of its last finished trigger, each once; readable while the query runs."""
    parts = spark.read.parquet(table_path)
    last = parts.agg(F.max("live_part")).first()[0]
    if last is None:
        return parts.drop("live_part")
    if not is_complete(spark, _part(table_path, last)):
        last -= 1
    return parts.where(F.col("live_part").isin(live_parts(last))).drop("live_part")


def latest_board(log: DataFrame) -> DataFrame:
    """Per ticker, the decodable message with the greatest (quote time, seq).

    A late message with an older time never displaces a newer one.  Works
    on batch and streaming frames; in a stream the state is one row per
    ticker.
    """
    messages = (parse_messages(log, dedupe=False)
                .withColumn("ts", parse_quote_time("last_refreshed"))
                .where(F.col("ts").isNotNull()))
    cols = ["last_refreshed", "ts", "bid_price", "ask_price", "seq"]
    return (messages.groupBy("ticker")
            .agg(F.max_by(F.struct(*cols), F.struct("ts", "seq")).alias("_b"))
            .select("ticker", *[F.col(f"_b.{c}").alias(c) for c in cols]))


def read_board(spark: SparkSession, board_path: str) -> DataFrame:
    """The newest complete version of the board."""
    versions = spark.read.schema(BOARD_SCHEMA).parquet(board_path)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == F.lit(newest)).drop("version")


def write_board_version(batch: DataFrame, path: str) -> None:
    """Write a version of the board as one file; it has one row per ticker.

    A shuffle parts this from the aggregation.  Merging the partitions of the
    aggregation instead would run them all in one task, with the memory of each.
    """
    batch.repartition(1).write.mode("overwrite").parquet(path)


def start_latest_board(spark: SparkSession, archive_path: str | None, board_path: str, checkpoint: str,
                       trigger: dict | None = None, max_files_per_trigger: int | None = None,
                       source: dict | None = None) -> StreamingQuery:
    """Maintain the per-ticker board as a table that stays readable; see ``read_board``.

    The aggregate state (one row per ticker) lives in the checkpoint, so a
    restart resumes it.  Each trigger adds a complete version of the board
    and removes the oldest that this run wrote beyond ``BOARD_VERSIONS``.
    ``source`` (format and options) names another stream than the archive.
    """
    keep_state_on_disk(spark)
    board = latest_board(log_stream(spark, archive_path, max_files_per_trigger, **(source or {})))

    written: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        version = f"{board_path}/version={batch_id}"
        write_board_version(batch, version)
        written.append(version)
        if len(written) > BOARD_VERSIONS:
            delete_paths(spark, [written.pop(0)])

    return (board.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or LIVE_REFRESH)).start())
