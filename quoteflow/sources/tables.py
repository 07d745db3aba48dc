"""Access to the landed Parquet tables, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from quoteflow.session import ensure_utc

TABLE_NAMES = [
    "pair_watch", "pair_requests", "vendor_responses",
    "quote_log", "delivery_batches", "tick_items",
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table; column pruning and filters reach the scan."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table with a declared schema; no rows if the folder does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
