"""Simple moving averages per ticker, in time order.

``sma_N`` is the average of the non-null values over the current row and
up to N earlier rows of the same ticker: N+1 rows, counted as rows, so
gaps in time do not matter and the first rows average what exists.  The
``exact_n`` option averages N rows instead (current plus N-1 earlier).

Averages of ``decimal(38,18)`` prices are Spark's exact decimal ``avg``,
``decimal(38,22)`` rounded half up, and null where an average does not fit.  The frames are evaluated with
``rolling_over_series``, so a hot ticker's history is spread over many
tasks instead of one.

Spark computes every sliding frame afresh, over 200 additions a row for the
lake's four periods.  Long histories take the difference of two running sums
instead, as long as no value is so large that a block's sum might not fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quoteflow.operators.series import (DEFAULT_BLOCK_ROWS, DEFAULT_BUCKET_SECONDS,
                                        number_series, rolling_over_series)
from quoteflow.schemas import LAKE_SMA_PERIODS, PRICE_DECIMAL

POSITION, _SUM, _COUNT = "_qf_position", "_qf_sum", "_qf_count"
# A block of this many such values sums up to less than 10^16, the whole digits of decimal(34,18).
LARGEST_VALUE = 10 ** 16 // (2 * DEFAULT_BLOCK_ROWS)


def frame_rows(period: int, exact_n: bool = False) -> int:
    """Rows before the current one that the frame reaches back."""
    if period < 0 or (exact_n and period < 1):
        raise ValueError(f"invalid moving-average period {period}")
    return period - 1 if exact_n else period


def sma_expressions(window: WindowSpec, value_col: str, periods: dict[str, int],
                    exact_n: bool = False) -> dict[str, Column]:
    """``{name: avg(value) over rows [-n, 0]}`` for each named period."""
    return {name: F.try_avg(F.col(value_col)).over(window.rowsBetween(-frame_rows(p, exact_n), 0))
            for name, p in periods.items()}


def running_sum_steps(window: WindowSpec, value_col: str, periods: dict[str, int],
                      exact_n: bool = False) -> list[dict[str, Column]]:
    """The same averages as ``sma_expressions``, each from two running sums and counts of the block."""
    so_far = window.rowsBetween(Window.unboundedPreceding, 0)
    steps = [{_SUM: F.sum(value_col).over(so_far), _COUNT: F.count(value_col).over(so_far)}, {}, {}]
    for name, period in periods.items():
        left_out = frame_rows(period, exact_n) + 1
        steps[1] |= {f"{_SUM}_{name}": F.lag(_SUM, left_out).over(window),
                     f"{_COUNT}_{name}": F.lag(_COUNT, left_out).over(window)}
        total, before = (F.coalesce(F.col(c).cast("decimal(34,18)"), F.lit(0)) for c in (_SUM, f"{_SUM}_{name}"))
        count = F.col(_COUNT) - F.coalesce(f"{_COUNT}_{name}", F.lit(0))
        # These types divide to exactly the type of an average, decimal(38,22).
        steps[2][name] = F.when(count > 0, (total - before).cast("decimal(34,18)") / count.cast("decimal(3,0)"))
    return steps


def running_sums_fit(df: DataFrame, value_col: str, periods: dict[str, int]) -> bool:
    """Whether no sum over a block can exceed what ``running_sum_steps`` holds; reads the values' extremes only."""
    if df.schema[value_col].dataType != PRICE_DECIMAL or max(periods.values()) > 900:
        return False
    return df.where(~F.col(value_col).between(-LARGEST_VALUE, LARGEST_VALUE)).isEmpty()


def add_moving_averages(df: DataFrame, value_col: str, periods: dict[str, int],
                        keys: list[str], time_col: str, tiebreak: str | list[str] | None = "seq",
                        exact_n: bool = False,
                        bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                        block_rows: int = DEFAULT_BLOCK_ROWS, running_sums: bool = False) -> DataFrame:
    """Add one moving-average column per entry of ``periods`` (name -> N).

    Rows are ordered by ``time_col`` then ``tiebreak`` within ``keys``;
    rows with a null ``time_col`` must be removed first.  All periods share
    one numbering and one block window, so adding four averages costs the
    same shuffles as adding one.  ``running_sums`` may be set where
    ``running_sums_fit``; the averages are the same.
    """
    ties = [tiebreak] if isinstance(tiebreak, str) else tiebreak or []
    order = [F.col(c) for c in (time_col, *ties)]
    numbered = number_series(df, keys, order, time_col, POSITION, bucket_seconds)
    lookback = max(frame_rows(p, exact_n) for p in periods.values())
    out = rolling_over_series(
        numbered, keys, POSITION, lookback,
        lambda w: (running_sum_steps if running_sums else sma_expressions)(w, value_col, periods, exact_n), block_rows)
    return out.select(*df.columns, *periods)


def lake_sma_periods(periods: list[int] | None = None) -> dict[str, int]:
    return {f"sma_{p}": p for p in (periods or LAKE_SMA_PERIODS)}
