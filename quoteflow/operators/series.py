"""Row-frame windows over long, skewed per-key series.

A plain ``Window.partitionBy(ticker).orderBy(ts)`` sends each ticker's
whole history to one task; with one hot pair holding a large share of all
ticks, that task becomes the job.  The two operators here give the same
answers with every group size bounded:

``number_series``
    Global 1-based position of each row within its key, in order.  Rows
    are ranked inside small (key, time bucket) groups; a cumulative sum
    over the per-bucket counts (one row per bucket, not per tick) supplies
    each bucket's starting offset.

``rolling_over_series``
    Evaluates window expressions whose frame reaches at most ``lookback``
    rows back.  Rows are cut into blocks of ``block_rows`` consecutive
    positions; each block also receives a copy of the last ``lookback``
    rows of the block before it, so every frame is complete inside its
    block.  Copies are bounded by ``lookback`` per block and are dropped
    after the window runs.

Both need the bucket to be non-decreasing in the order, which holds for
time buckets of a series ordered by time first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quoteflow.session import stage, write_tasks

DEFAULT_BUCKET_SECONDS = 3600
DEFAULT_BLOCK_ROWS = 50_000

_B, _LP, _N, _S, _T, _OWN = "_qf_bucket", "_qf_lpos", "_qf_n", "_qf_start", "_qf_block", "_qf_own"
_ID_BITS = 33  # monotonically_increasing_id counts rows in the lower 33 bits, partitions above


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Integer time bucket of a timestamp, ``seconds`` wide."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(col) / F.lit(seconds * 1_000_000)).cast("long")


def number_series(df: DataFrame, keys: list[str], order: list[Column | str],
                  time_col: str, position_col: str = "position",
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add the 1-based position of each row within its key, in ``order``.

    ``order`` must start with ``time_col`` (or an expression non-decreasing
    in it) and be unique within a key.  Rows with a null ``time_col`` must
    be removed first.
    """
    bucketed = df.withColumn(_B, time_bucket(time_col, bucket_seconds))
    ranked = bucketed.withColumn(
        _LP, F.row_number().over(Window.partitionBy(*keys, _B).orderBy(*order)))
    sizes = bucketed.groupBy(*keys, _B).agg(F.count("*").alias(_N))
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*keys, _B, F.coalesce(F.sum(_N).over(before), F.lit(0)).alias(_S))
    return (ranked.join(starts, on=[*keys, _B])
            .withColumn(position_col, (F.col(_S) + F.col(_LP)).cast("long"))
            .drop(_B, _LP, _S))


def number_rows(df: DataFrame, order: list[str], position_col: str = "position") -> DataFrame:
    """Add the 1-based position of each row in the whole table, by the unique ``order``.

    Every task sorts and counts one range of the rows; the ranges' sizes, one
    row a task, give where each range starts.  The rows are staged, so a task
    that runs again cannot number them differently.
    """
    ranges = df.repartitionByRange(write_tasks(df.sparkSession), *order).sortWithinPartitions(*order)
    placed = stage(ranges.withColumn(_LP, F.monotonically_increasing_id())).withColumn(
        _B, F.shiftright(_LP, _ID_BITS))
    before = Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(_B).agg(F.count("*").alias(_N)).select(
        _B, F.coalesce(F.sum(_N).over(before), F.lit(0)).alias(_S))
    place = F.col(_LP).bitwiseAND(F.lit((1 << _ID_BITS) - 1))
    return (placed.join(F.broadcast(starts), _B)
            .withColumn(position_col, F.col(_S) + place + 1).drop(_B, _LP, _S))


def rolling_over_series(df: DataFrame, keys: list[str], position_col: str, lookback: int,
                        build: Callable[[WindowSpec], dict[str, Column] | list[dict[str, Column]]],
                        block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Evaluate ``build(window)`` where every frame reaches <= ``lookback`` rows back.

    ``window`` is partitioned by the keys and a position block and ordered
    by ``position_col``; ``build`` returns new column expressions over it
    (e.g. ``avg(x).over(w.rowsBetween(-10, 0))`` or ``lag(ts).over(w)``), or
    several such steps, each of which may use the columns of those before it.
    """
    size = max(int(block_rows), int(lookback), 1)
    pos0 = F.col(position_col) - 1
    block = F.floor(pos0 / size).cast("long")
    # One pass: a row in the last ``lookback`` positions of its block is
    # emitted twice, as itself and as context for the next block.
    targets = F.array(block)
    if lookback > 0:
        targets = F.when(F.pmod(pos0, F.lit(size)) >= size - lookback,
                         F.array(block, block + 1)).otherwise(F.array(block))
    frame = (df.withColumn(_T, F.explode(targets))
             .withColumn(_OWN, F.col(_T) == block))
    # An explicit width keeps adaptive execution from folding the blocks of
    # all keys into one task; each block is still one bounded window group.
    frame = frame.repartition(write_tasks(df.sparkSession), *keys, _T)
    window = Window.partitionBy(*keys, _T).orderBy(position_col)
    steps = build(window)
    for columns in [steps] if isinstance(steps, dict) else steps:
        frame = frame.withColumns(columns)
    return frame.where(F.col(_OWN)).drop(_T, _OWN)
