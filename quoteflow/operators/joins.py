"""Finding the stored partitions that a batch touches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def touched_partitions(rows: DataFrame, columns: list[str]):
    """A predicate selecting the partitions (values of ``columns``) that ``rows`` touch.

    The distinct partition values of a batch are few (a handful of dates
    and hours), so they are gathered as literals: the predicate then
    prunes partitions statically when the stored table is scanned, instead
    of reading every partition to join against them.  Returns None when
    ``rows`` is empty.
    """
    values = rows.select(*columns).distinct().collect()
    if not values:
        return None
    predicate = None
    for column in columns:
        present = {r[column] for r in values}
        known = [v for v in present if v is not None]
        term = F.col(column).isin(known) if known else F.lit(False)
        if None in present:
            term = term | F.col(column).isNull()
        predicate = term if predicate is None else predicate & term
    return predicate
