"""Schemas and fixed field lists of the quote domain.

A quote moves through four forms: the vendor's reply (nine labelled
strings), the canonical quote (snake-case names, double prices) that is
published as a JSON message, the tick row (exact decimal prices, keyed by
ticker and quote-time text) and the lake row (tick plus moving averages,
partitioned by ticker, date and hour).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Vendor reply labels and the canonical field each one is renamed to, in
# the vendor's order.  These must match the vendor's JSON exactly.
VENDOR_FIELD_NAMES = [
    ("1. From_Currency Code", "from_currency_code"),
    ("2. From_Currency Name", "from_currency_name"),
    ("3. To_Currency Code", "to_currency_code"),
    ("4. To_Currency Name", "to_currency_name"),
    ("5. Exchange Rate", "exchange_rate"),
    ("6. Last Refreshed", "last_refreshed"),
    ("7. Time Zone", "time_zone"),
    ("8. Bid Price", "bid_price"),
    ("9. Ask Price", "ask_price"),
]

# Top-level key of a good vendor reply body.
VENDOR_QUOTE_OBJECT = "Realtime Currency Exchange Rate"

# The canonical fields that hold prices.
PRICE_FIELDS = ["exchange_rate", "bid_price", "ask_price"]

# Canonical quote fields in message order.
QUOTE_FIELDS = [name for _, name in VENDOR_FIELD_NAMES]

# Exact prices: 18 places, as the tick store and lake hold them.
PRICE_DECIMAL = T.DecimalType(38, 18)
# Moving averages of PRICE_DECIMAL values.
AVERAGE_DECIMAL = T.DecimalType(38, 22)

# Periods of the lake's four bid moving averages.
LAKE_SMA_PERIODS = [10, 30, 60, 100]

# Partition columns of the lake, outermost first.
LAKE_PARTITIONS = ["ticker", "date", "hour"]


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CANONICAL_QUOTE_SCHEMA = _struct(
    [(f, T.DoubleType() if f in PRICE_FIELDS else T.StringType()) for f in QUOTE_FIELDS])

# Quote message as the tick consumer decodes it: exact decimal prices.
DECIMAL_MESSAGE_SCHEMA = _struct(
    [(f, PRICE_DECIMAL if f in PRICE_FIELDS else T.StringType()) for f in QUOTE_FIELDS])

# Quote message as the continuous SQL table declares it: 32-bit float prices.
FLOAT_MESSAGE_SCHEMA = _struct(
    [(f, T.FloatType() if f in PRICE_FIELDS else T.StringType()) for f in QUOTE_FIELDS])

LOG_SCHEMA = _struct([
    ("seq", T.LongType()),
    ("key", T.StringType()),
    ("value", T.BinaryType()),
    ("arrival_ts", T.TimestampType()),
])

ARCHIVED_LOG_SCHEMA = _struct([
    ("seq", T.LongType()),
    ("key", T.StringType()),
    ("value", T.BinaryType()),
    ("arrival_ts", T.TimestampType()),
    ("arrival_date", T.DateType()),
    ("arrival_hour", T.StringType()),
])

TICK_COLUMNS = [
    "ticker", "last_refreshed", "from_currency_code", "from_currency_name",
    "to_currency_code", "to_currency_name", "time_zone",
    "exchange_rate", "bid_price", "ask_price",
]

TICK_SCHEMA = _struct([
    ("ticker", T.StringType()),
    ("last_refreshed", T.StringType()),
    ("from_currency_code", T.StringType()),
    ("from_currency_name", T.StringType()),
    ("to_currency_code", T.StringType()),
    ("to_currency_name", T.StringType()),
    ("time_zone", T.StringType()),
    ("exchange_rate", PRICE_DECIMAL),
    ("bid_price", PRICE_DECIMAL),
    ("ask_price", PRICE_DECIMAL),
    ("seq", T.LongType()),
    ("date", T.DateType()),
])

LAKE_COLUMNS = [
    "from_currency_code", "from_currency_name", "to_currency_code", "to_currency_name",
    "time_zone", "last_refreshed", "exchange_rate", "bid_price", "ask_price",
    "sma_10", "sma_30", "sma_60", "sma_100", "ticker", "date", "hour",
]

LAKE_SCHEMA = _struct([
    ("from_currency_code", T.StringType()),
    ("from_currency_name", T.StringType()),
    ("to_currency_code", T.StringType()),
    ("to_currency_name", T.StringType()),
    ("time_zone", T.StringType()),
    ("last_refreshed", T.TimestampType()),
    ("exchange_rate", PRICE_DECIMAL),
    ("bid_price", PRICE_DECIMAL),
    ("ask_price", PRICE_DECIMAL),
    ("sma_10", AVERAGE_DECIMAL),
    ("sma_30", AVERAGE_DECIMAL),
    ("sma_60", AVERAGE_DECIMAL),
    ("sma_100", AVERAGE_DECIMAL),
    ("ticker", T.StringType()),
    ("date", T.DateType()),
    ("hour", T.StringType()),
])
