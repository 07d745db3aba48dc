"""Typing the schemaless export of the keyed tick store.

Each export row carries the store's key (``ticker``, ``last_refreshed``)
and the item as JSON text.  Typing happens on the executors, by default with a
fixed schema and exact decimal prices; ``inferred_schema`` adds the attributes
that items have beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.schemas import PRICE_DECIMAL, PRICE_FIELDS, TICK_COLUMNS

ITEM_SCHEMA = T.StructType([
    T.StructField(c, PRICE_DECIMAL if c in PRICE_FIELDS else T.StringType()) for c in TICK_COLUMNS
])


def inferred_schema(items: DataFrame) -> T.StructType:
    """ITEM_SCHEMA and, by name, every further attribute that any item has.

    Types are merged on the executors: numbers of any form are exact decimals,
    truth values booleans, and all else is text, also an attribute that holds
    one type here and another there.
    """
    kinds = (items.select(F.explode(F.from_json("item", "map<string, variant>")).alias("name", "value"))
             .groupBy("name").agg(F.schema_of_variant_agg("value").alias("kind"))
             .where(~F.col("name").isin(TICK_COLUMNS)).orderBy("name").collect())
    numbers = ("BIGINT", "DECIMAL", "DOUBLE", "FLOAT")
    types = [PRICE_DECIMAL if k.startswith(numbers) else T.BooleanType() if k == "BOOLEAN" else T.StringType()
             for _, k in kinds]
    return T.StructType([*ITEM_SCHEMA, *(T.StructField(name, t) for (name, _), t in zip(kinds, types))])


def infer_records(items: DataFrame, schema: T.StructType = ITEM_SCHEMA) -> DataFrame:
    """One typed row per export row, columns read from the item JSON.

    Strings are copied exactly; prices are the exact value of their number
    text rounded half up to 18 places; missing attributes are null and
    attributes outside ``schema`` are dropped.  Repeated rows are kept.
    """
    return items.select(F.from_json("item", schema, {"mode": "PERMISSIVE"}).alias("_i")).select("_i.*")


def dedupe_items(items: DataFrame) -> DataFrame:
    """One typed row per (ticker, last_refreshed) key of the export.

    Identical rows collapse; when a key holds different items (an item
    updated during a parallel export), the item text that sorts last by
    code point is kept.  ``max`` is a partial aggregate, so a hot key is
    reduced before the shuffle.
    """
    kept = items.groupBy("ticker", "last_refreshed").agg(F.max("item").alias("item"))
    return infer_records(kept)
