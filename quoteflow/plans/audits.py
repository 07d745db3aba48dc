"""Audits of the quote stream: what its messages hold, and whether each was delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions.codec import field_types, utf8_text
from quoteflow.functions.duckdb_sql import DECODED_LOG_CTE, utc
from quoteflow.plans.ticks import read_log
from quoteflow.session import ensure_utc
from quoteflow.sources.envelopes import delivered_records
from quoteflow.sources.tables import read_table

RETENTION_HOURS = 24


def delivery_reconciliation(spark: SparkSession, tables_dir: str,
                            retention_hours: int = RETENTION_HOURS) -> DataFrame:
    """Per message since the first delivered one: deliveries, state, first intact arrival, end of replay.

    Records are counted per message and payload before the join, so a message
    delivered very often does not weigh on it.
    """
    ensure_utc(spark)
    records = delivered_records(read_table(spark, tables_dir, "delivery_batches")).where("seq is not null")
    start = records.agg(F.min("seq")).first()[0]
    log = read_log(spark, tables_dir).where(F.col("seq") >= F.lit(start).cast("long"))
    messages = log.select("seq", "arrival_ts", "value").dropDuplicates(["seq"])
    payloads = records.groupBy("seq", "payload").agg(F.count("*").alias("n"), F.min("invoked_at").alias("first"))
    intact = F.min(F.when(F.col("payload") == F.col("value"), F.col("first")))
    deliveries = F.coalesce(F.sum("n"), F.lit(0))
    return messages.join(payloads, "seq", "left").groupBy("seq", "arrival_ts").agg(
        deliveries.alias("deliveries"),
        F.when(intact.isNotNull(), "intact").when(deliveries > 0, "damaged").otherwise("missing").alias("state"),
        intact.alias("first_intact")).withColumn(
        "replay_until", F.col("arrival_ts") + F.make_dt_interval(hours=F.lit(retention_hours)))


def message_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day, the fields that messages carry, their JSON types and how many messages have them."""
    ensure_utc(spark)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    found = read_log(spark, tables_dir).select(
        "seq", F.to_date("arrival_ts").alias("date"), field_types(utf8_text("value")).alias("fields"))
    return (found.where("fields is not null").dropDuplicates(["seq"]).select("date", F.inline("fields"))
            .groupBy("date", "field", "type").agg(F.count("*").alias("messages")))


# DuckDB SQL stating what the jobs return, over views named after the landed tables (tests only).
DELIVERY_RECONCILIATION_SQL = f"""
WITH r AS (SELECT CAST(r.kinesis.sequenceNumber AS BIGINT) AS seq, r.kinesis.data AS data, {utc('invoked_at')} AS at
           FROM (SELECT invoked_at, unnest(records) AS r FROM delivery_batches)),
m AS (SELECT DISTINCT ON (seq) seq, {utc('arrival_ts')} AS arrival_ts, value FROM quote_log
      WHERE seq >= (SELECT min(seq) FROM r)),
j AS (SELECT m.seq, arrival_ts, count(r.seq) AS deliveries, min(r.at) FILTER (r.data = to_base64(m.value)) AS first_intact
      FROM m LEFT JOIN r ON r.seq = m.seq GROUP BY ALL)
SELECT *, CASE WHEN first_intact IS NOT NULL THEN 'intact' WHEN deliveries > 0 THEN 'damaged' ELSE 'missing' END AS state,
       arrival_ts + INTERVAL 24 HOUR AS replay_until FROM j"""

MESSAGE_FIELD_PROFILE_SQL = DECODED_LOG_CTE + """,
f AS (SELECT DISTINCT seq, CAST(arrival_ts AS DATE) AS date, js, unnest(json_keys(js)) AS field
      FROM log_json WHERE js IS NOT NULL),
k AS (SELECT date, field, json_type(js, '$."' || field || '"') AS kind FROM f)
SELECT date, field, CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                              WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS type,
       count(*) AS messages FROM k GROUP BY ALL"""
