"""Joining a table of groups back to the rows that it was made from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.session import stage

MOST_BROADCAST = 100_000


def add_by_key(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Add the columns of ``groups`` (one row per value of ``key``, null included) to all rows.

    Up to ``MOST_BROADCAST`` groups go to every task, so that a frequent key
    needs no shuffle.  More are joined in the ordinary way, where adaptive
    execution splits a frequent key.
    """
    groups = stage(groups.withColumnRenamed(key, "_key"))
    few = groups.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST
    return rows.join(F.broadcast(groups) if few else groups, F.col(key).eqNullSafe(F.col("_key"))).drop("_key")
