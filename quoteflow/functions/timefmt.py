"""Quote-time expressions.

Quote times travel as text ``yyyy-MM-dd HH:mm:ss`` in UTC; some vendors
drop the zero padding (``2024-3-5 7:04:05``).  The time zone field is
carried but never applied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reads padded and unpadded spellings alike; impossible dates give null.
QUOTE_TIME_PATTERN = "yyyy-M-d H:m:s"
# The canonical, zero-padded spelling.
PADDED_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
PADDED_TIME_REGEX = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# Message partition key: the quote's hour, with a literal Z.
HOUR_KEY_PATTERN = "yyyy-MM-dd'T'HH':00:00Z'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_quote_time(text: Column | str) -> Column:
    """Timestamp of a quote-time text, padded or not; null when unreadable."""
    return F.try_to_timestamp(_col(text), F.lit(QUOTE_TIME_PATTERN))


def is_padded_time(text: Column | str) -> Column:
    """True when the text is in the canonical zero-padded spelling."""
    return _col(text).rlike(PADDED_TIME_REGEX)


def hour_key(ts: Column | str) -> Column:
    """The ``yyyy-MM-ddTHH:00:00Z`` key of a timestamp's hour."""
    return F.date_format(_col(ts), HOUR_KEY_PATTERN)


def hour_text(ts: Column | str) -> Column:
    """Two-digit hour of a timestamp, 00 to 23."""
    return F.date_format(_col(ts), "HH")


def to_datetime(value: str | dt.datetime) -> dt.datetime:
    """Accept ``datetime`` or ISO-like text for job parameters."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else \
            value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return dt.datetime.fromisoformat(str(value).replace("T", " ").rstrip("Z"))


def floor_hour(value: str | dt.datetime) -> dt.datetime:
    return to_datetime(value).replace(minute=0, second=0, microsecond=0)


def lookback_bounds(as_of: str | dt.datetime, hours: int = 2) -> tuple[str, str]:
    """Text bounds of the hourly job: (floor(as_of) - hours, floor(as_of)).

    Both bounds are zero-padded ``yyyy-MM-dd HH:00:00`` text and are meant
    to be compared with quote-time text, both ends included.  A single
    ``as_of`` fixes both, so a run can never straddle an hour.
    """
    hi = floor_hour(as_of)
    lo = hi - dt.timedelta(hours=hours)
    fmt = "%Y-%m-%d %H:00:00"
    return lo.strftime(fmt), hi.strftime(fmt)


def ts_literal(value: str | dt.datetime) -> Column:
    """A TIMESTAMP literal (session zone UTC) from a parameter."""
    return F.lit(to_datetime(value).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
