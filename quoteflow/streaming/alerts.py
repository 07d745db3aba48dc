"""Alerts on the quote stream: one each time a ticker's bid has moved by a given share since its last alert.

Each alert is the base of the next, so a ticker's messages are followed one by
one, in seq order: Spark sorts every micro-batch by ticker and seq, and a task
holds one Arrow batch and one base at a time.  The bases after each micro-batch
are stored beside the checkpoint, one row per ticker.  A batch that runs again
starts from the same bases and replaces its own output.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Context, Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteflow.functions.timefmt import parse_quote_time
from quoteflow.operators.messages import parse_messages
from quoteflow.session import stage
from quoteflow.sources.log import delete_paths
from quoteflow.streaming.live import LIVE_REFRESH, live_table_writer
from quoteflow.streaming.sources import log_stream

THRESHOLD = "0.01"
ALERT_COLUMNS = ["ticker", "seq", "ts", "bid_price", "base_seq", "base_price", "change"]
# One row per ticker: its newest quote time so far and the message that it is compared with.
BASE_SCHEMA = "ticker string, ts timestamp, base_seq long, base_price decimal(38,18)"
FOLLOWED_SCHEMA = pa.schema([("ticker", pa.string()), ("seq", pa.int64()), ("ts", pa.timestamp("us", "UTC")),
                             ("bid_price", pa.decimal128(38, 18)), ("base_seq", pa.int64()),
                             ("base_price", pa.decimal128(38, 18))])


def priced_messages(log: DataFrame) -> DataFrame:
    """Decodable messages with a readable time and a bid above zero: ticker, seq, ts, bid_price."""
    return parse_messages(log, dedupe=False).select(
        "ticker", "seq", parse_quote_time("last_refreshed").alias("ts"), "bid_price").where("ts is not null and bid_price > 0")


def follow_prices(messages: DataFrame, bases: DataFrame, threshold: str = THRESHOLD) -> DataFrame:
    """Alerts among ``messages``, and each ticker's new base (the rows without a seq).

    A message counts only if its time is later than that of all the ticker's
    messages before it.  The first that counts is the first base.  Prices are
    compared exactly.
    """
    exact, share = Context(prec=100), Decimal(threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ticker = newest = base_seq = base = None
        for batch in batches:
            out = []
            for row in zip(*(batch[c].to_pylist() for c in ("ticker", "seq", "ts", "bid_price", "base_seq"))):
                name, seq, ts, bid, held = row
                if name != ticker:
                    if ticker is not None:
                        out.append((ticker, None, newest, None, base_seq, base))
                    ticker, newest, base_seq, base = name, ts, seq if held is None else held, bid
                elif ts > newest:
                    newest = ts
                    if exact.abs(exact.subtract(bid, base)) >= exact.multiply(share, base):
                        out.append((name, seq, ts, bid, base_seq, base))
                        base_seq, base = seq, bid
            yield _table(out)
        if ticker is not None:
            yield _table([(ticker, None, newest, None, base_seq, base)])

    known = bases.select("ticker", F.lit(None).cast("long").alias("seq"), "ts", F.col("base_price").alias("bid_price"), "base_seq")
    rows = known.unionByName(messages.withColumn("base_seq", F.lit(None).cast("long")))
    return rows.repartition("ticker").sortWithinPartitions("ticker", F.col("seq").asc_nulls_first()).mapInArrow(
        run, "ticker string, seq long, ts timestamp, bid_price decimal(38,18), base_seq long, base_price decimal(38,18)")


def _table(rows: list[tuple]) -> pa.RecordBatch:
    columns = [*zip(*rows)] or [()] * len(FOLLOWED_SCHEMA)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, FOLLOWED_SCHEMA)], schema=FOLLOWED_SCHEMA)


def start_price_alerts(spark: SparkSession, archive_path: str | None, alerts_path: str, checkpoint: str,
                       threshold: str = THRESHOLD, trigger: dict | None = None,
                       source: dict | None = None) -> StreamingQuery:
    """Raise alerts from the log's oldest record on into a live table, readable with ``read_live_table``.

    ``source`` (format and options) names another stream than the archive.
    A trigger takes all that has landed, as the log's order holds between
    triggers and not between files.
    """
    publish = live_table_writer(alerts_path)
    written: list[str] = []

    def bases_after(batch_id: int) -> str:
        return f"{checkpoint}-bases/batch={batch_id}"

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        bases = (session.read.schema(BASE_SCHEMA).parquet(bases_after(batch_id - 1)) if batch_id
                 else session.createDataFrame([], BASE_SCHEMA))
        found = stage(follow_prices(priced_messages(batch), bases, threshold))
        (found.where("seq is null").select("ticker", "ts", "base_seq", "base_price")
         .repartition(1).write.mode("overwrite").parquet(bases_after(batch_id)))
        change = F.col("bid_price").cast("double") / F.col("base_price").cast("double") - 1
        publish(found.where("seq is not null").withColumn("change", change).select(*ALERT_COLUMNS), batch_id)
        written.append(bases_after(batch_id))
        if len(written) > 2:
            delete_paths(session, [written.pop(0)])

    stream = log_stream(spark, archive_path, None, **(source or {}))
    return (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or LIVE_REFRESH)).start())
