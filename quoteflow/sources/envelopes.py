"""Consumer delivery batches: unnesting envelopes and decoding their records.

Each delivery holds 1 to 100 stream records.  Unnesting keeps the record
position, decodes the base64 payload to bytes and checks UTF-8; a record
that fails is marked, not dropped, so no bad record stops a batch.
Re-delivered batches repeat records under the same seq and are collapsed
by seq before the upsert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.codec import STRICT_BASE64_REGEX, decode_base64_text
from quoteflow.operators.messages import decode_log


def _records(batches: DataFrame) -> DataFrame:
    return batches.select("batch_id", "invoked_at", "attempt",
                          F.posexplode("records").alias("position", "r"))


def _arrival(seconds_col: str):
    # Arrival stamps are seconds since the epoch with millisecond digits;
    # rounding to microseconds keeps them exact.
    return F.timestamp_micros(F.round(F.col(seconds_col) * F.lit(1_000_000)).cast("long"))


def decode_envelopes(batches: DataFrame) -> DataFrame:
    """One row per record of each batch, in order, payload decoded and errors marked."""
    rec = _records(batches).select(
        "batch_id", "attempt", "invoked_at", F.col("position").cast("int").alias("position"),
        F.col("r.kinesis.sequenceNumber").try_cast("long").alias("seq"),
        F.col("r.kinesis.partitionKey").alias("partition_key"),
        _arrival("r.kinesis.approximateArrivalTimestamp").alias("arrival_ts"),
        decode_base64_text(F.col("r.kinesis.data")).alias("_d"))
    return rec.select("batch_id", "attempt", "invoked_at", "position", "seq", "partition_key",
                      "arrival_ts", F.col("_d.payload").alias("payload"),
                      F.col("_d.error").alias("error"))


def _payload_bytes():
    data = F.col("r.kinesis.data")
    return F.when(data.rlike(STRICT_BASE64_REGEX), F.try_to_binary(data, F.lit("base64")))


def delivered_records(batches: DataFrame) -> DataFrame:
    """One row per delivered record: seq, payload (bytes; null if not valid base64), invoked_at."""
    return _records(batches).select(F.col("r.kinesis.sequenceNumber").try_cast("long").alias("seq"),
                                    _payload_bytes().alias("payload"), "invoked_at")


def envelope_log(batches: DataFrame) -> DataFrame:
    """Delivered records as log rows: (seq, key, value, arrival_ts, base64_ok).

    ``value`` holds the decoded payload bytes (not checked for UTF-8 here)
    and is null when the data is not valid standard base64.
    """
    return _records(batches).select(
        F.col("r.kinesis.sequenceNumber").try_cast("long").alias("seq"),
        F.col("r.kinesis.partitionKey").alias("key"),
        _payload_bytes().alias("value"),
        _arrival("r.kinesis.approximateArrivalTimestamp").alias("arrival_ts"))


def decode_envelope_messages(batches: DataFrame) -> DataFrame:
    """Every delivered seq once, decoded, with reason bad_base64 or a message reason."""
    log = envelope_log(batches).where(F.col("seq").isNotNull())
    decoded = decode_log(log, dedupe=True)
    return decoded.withColumn(
        "reason", F.when(F.col("value").isNull(), F.lit("bad_base64")).otherwise(F.col("reason")))


def redelivery(envelopes: DataFrame) -> DataFrame:
    """Per delivered seq: batches carrying it, first/last invocation, max attempt."""
    return (envelopes.where(F.col("seq").isNotNull())
            .groupBy("seq")
            .agg(F.count_distinct("batch_id").alias("deliveries"),
                 F.min("invoked_at").alias("first_invoked"),
                 F.max("invoked_at").alias("last_invoked"),
                 F.max("attempt").alias("max_attempt")))
