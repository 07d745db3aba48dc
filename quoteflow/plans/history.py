"""Starting a lake from the tick store's export and the stream log together.

The export reaches further back than the log, and the log holds what the export
lacks.  Both are read into one tick history, so averages run through from one
to the other, and fields beyond the nine known ones are kept if declared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.functions.codec import field_types, once
from quoteflow.functions.duckdb_sql import TICKS_CTE, price_ok, quote_time
from quoteflow.operators.averages import add_moving_averages, lake_sma_periods, running_sums_fit
from quoteflow.operators.lake import add_partition_columns, with_quote_timestamp
from quoteflow.operators.messages import QUARANTINE_COLUMNS, decode_log, distinct_seq
from quoteflow.operators.ticks import TICK_KEY, latest_per_key
from quoteflow.plans.lake import LAKE_SELECT, sma_columns_sql, write_history
from quoteflow.plans.ticks import read_log, write_quarantine
from quoteflow.schemas import (LAKE_COLUMNS, LAKE_PARTITIONS, LAKE_SCHEMA, PRICE_DECIMAL, PRICE_FIELDS,
                               TICK_COLUMNS)
from quoteflow.session import ensure_utc, scratch_path, stage
from quoteflow.sources.catalog import register_table
from quoteflow.sources.tables import read_table
from quoteflow.sources.tick_store import ITEM_SCHEMA

EXTRA_FIELDS = T.StructType([T.StructField("source", T.StringType()), T.StructField("volume_24h", PRICE_DECIMAL)])


def check_extra_fields(extra: T.StructType) -> None:
    """Declared fields are texts or exact decimals, and none has the name of a known column."""
    known = {*LAKE_COLUMNS, *TICK_COLUMNS, "seq"}
    for field in extra:
        if field.name in known or not isinstance(field.dataType, (T.StringType, T.DecimalType)):
            raise ValueError(f"cannot declare {field.name} {field.dataType.simpleString()}")


def read_object(text: Column, schema: T.StructType) -> Column:
    """One look at a JSON object: struct(types, values); ``types`` is null if the text is none."""
    return once(F.struct(F.map_from_entries(field_types(text)).alias("types"),
                         F.from_json(text, schema, {"mode": "PERMISSIVE"}).alias("values")))


def declared(extra: T.StructType) -> list[Column]:
    """The declared fields of a ``read_object`` column ``_o``; null where the JSON type is another."""
    return [F.when(F.col("_o.types")[f.name] == ("string" if isinstance(f.dataType, T.StringType) else "number"),
                   F.col("_o.values")[f.name]).alias(f.name) for f in extra]


def store_items(items: DataFrame, extra: T.StructType) -> DataFrame:
    """Export rows under the store's own key, with the item's other fields, its ``types`` and a ``reason``.

    The reason is ``not_json``, ``bad_price`` (a price that is neither null nor
    a finite number that fits) or null.
    """
    inner = [f for f in ITEM_SCHEMA if f.name not in TICK_KEY]
    read = items.select(*TICK_KEY, "item", read_object(F.col("item"), T.StructType([*inner, *extra])).alias("_o"))
    types = F.col("_o.types")

    def unfit(price: str) -> Column:
        kind = F.coalesce(types[price], F.lit("null"))
        return (kind != "null") & ((kind != "number") | F.col("_o.values")[price].isNull())

    reason = F.when(types.isNull(), "not_json").when(F.greatest(*map(unfit, PRICE_FIELDS)), "bad_price")
    return read.select(*TICK_KEY, "item", reason.alias("reason"), types.alias("types"),
                       *[F.col("_o.values")[f.name].alias(f.name) for f in inner], *declared(extra))


def undeclared_fields(items: DataFrame, extra: T.StructType) -> DataFrame:
    """Fields that ``store_items`` rows carry beyond the known and declared ones: field, type, items."""
    known = [*TICK_COLUMNS, *extra.names]
    return (items.select(F.explode("types").alias("field", "type")).where(~F.col("field").isin(known))
            .groupBy("field", "type").agg(F.count("*").alias("items")))


def merge_histories(items: DataFrame, messages: DataFrame, extra: T.StructType) -> DataFrame:
    """One row per key: the message with the highest seq, or else the item whose text sorts last."""
    columns = [c for c in TICK_COLUMNS if c not in TICK_KEY] + extra.names
    stored = (items.groupBy(*TICK_KEY).agg(F.max_by(F.struct(*columns), "item").alias("_i"))
              .select(*TICK_KEY, "_i.*", F.lit(None).cast("long").alias("seq")))
    return latest_per_key(stored.unionByName(messages.select(*TICK_COLUMNS, "seq", *extra.names)), TICK_KEY)


def store_to_lake(spark: SparkSession, tables_dir: str, extra_fields: T.StructType = EXTRA_FIELDS,
                  lake_path: str | None = None, lake_name: str = "store_lake") -> DataFrame:
    """The lake over the whole tick-store export and the whole log, with seq and the declared fields.

    Rows of the export have no seq and come first among ticks of one time, by
    their time text.  Beside the lake lie ``-fields`` (what the export holds
    beyond the declared fields), ``-bad-items`` and ``-bad-messages``.  The lake
    is in the catalog as ``lake_name``.
    """
    ensure_utc(spark)
    check_extra_fields(extra_fields)
    lake_path = lake_path or scratch_path(spark, "store-lake")
    items = stage(store_items(read_table(spark, tables_dir, "tick_items"), extra_fields))
    undeclared_fields(items, extra_fields).write.mode("overwrite").parquet(f"{lake_path}-fields")
    items.where("reason is not null").select(*TICK_KEY, "reason", "item").write.mode("overwrite").parquet(
        f"{lake_path}-bad-items")

    log = decode_log(read_log(spark, tables_dir), dedupe=False)
    text = F.when(F.col("reason").isNull(), F.col("value").cast("string"))
    decoded = stage(log.withColumn("_o", read_object(text, extra_fields)).select(
        *TICK_COLUMNS, "seq", "arrival_ts", "reason", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        *declared(extra_fields)))
    write_quarantine(distinct_seq(decoded.where("reason is not null").select(*QUARANTINE_COLUMNS)),
                     f"{lake_path}-bad-messages")

    ticks = merge_histories(items.where("reason is null"), decoded.where("reason is null"), extra_fields)
    timed = stage(with_quote_timestamp(ticks.withColumn("_text", F.col("last_refreshed")))
                  .where(F.col("last_refreshed").isNotNull()))
    periods = lake_sma_periods()
    averaged = add_moving_averages(timed, "bid_price", periods, ["ticker"], "last_refreshed", ["seq", "_text"],
                                   running_sums=running_sums_fit(timed, "bid_price", periods))
    rows = write_history(add_partition_columns(averaged).select(*LAKE_COLUMNS, "seq", *extra_fields.names), lake_path)
    schema = T.StructType([*LAKE_SCHEMA, T.StructField("seq", T.LongType()), *extra_fields])
    register_table(spark, lake_name, lake_path, schema, LAKE_PARTITIONS)
    return rows


# DuckDB SQL stating what the job returns, over views named after the landed tables (tests only).
_SHARED = ", ".join(c for c in TICK_COLUMNS if c not in PRICE_FIELDS)
_ITEM_FIELDS = ", ".join(f"json_extract_string(js, '$.{c}') AS {c}" for c in TICK_COLUMNS
                         if c not in PRICE_FIELDS and c not in TICK_KEY)
# Prices of the export have more digits than DuckDB keeps of a JSON number, so they are read from the text.
_ITEM_PRICES = ", ".join(f"""TRY_CAST(regexp_extract(item, '"{p}"\\s*:\\s*([-+.0-9eE]+)', 1) AS DECIMAL(38,18)) AS {p}"""
                         for p in PRICE_FIELDS)
_EXTRA = """CASE WHEN json_type(js, '$.source') = 'VARCHAR' THEN json_extract_string(js, '$.source') END AS source,
       CASE WHEN json_type(js, '$.volume_24h') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(json_extract_string(js, '$.volume_24h') AS DECIMAL(38,18)) END AS volume_24h"""

STORE_TO_LAKE_SQL = TICKS_CTE + f""",
item_json AS (SELECT *, CASE WHEN json_valid(item) AND json_type(item::JSON) = 'OBJECT' THEN item::JSON END AS js
              FROM tick_items),
good_items AS (SELECT *, row_number() OVER (PARTITION BY ticker, last_refreshed ORDER BY item DESC) AS rn
               FROM item_json WHERE js IS NOT NULL AND {' AND '.join(price_ok('js', p) for p in PRICE_FIELDS)}),
both_sources AS (
  SELECT {_SHARED}, {', '.join(PRICE_FIELDS)}, seq, {_EXTRA} FROM ticks JOIN log_json USING (seq)
  UNION ALL BY NAME
  SELECT ticker, last_refreshed, {_ITEM_FIELDS}, {_ITEM_PRICES}, NULL::BIGINT AS seq, {_EXTRA}
  FROM good_items g WHERE rn = 1 AND NOT EXISTS (
    SELECT 1 FROM ticks t WHERE t.ticker = g.ticker AND t.last_refreshed = g.last_refreshed)),
history AS (SELECT *, {sma_columns_sql(lambda p: p, 'ts, seq NULLS FIRST, last_refreshed')}
            FROM (SELECT *, {quote_time('last_refreshed')} AS ts FROM both_sources) WHERE ts IS NOT NULL)
SELECT {LAKE_SELECT}, seq, source, volume_24h FROM history"""
