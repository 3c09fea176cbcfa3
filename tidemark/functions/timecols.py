"""Instants as typed literals.

Run times and cutoffs are wall-clock values given by the caller, never
read from the machine clock.  They become literals of the compared
column's type, so a ``timestamp_ntz`` change column is compared without
any time zone shift and a zoned ``timestamp`` is read in the session time
zone.  The literal is cast, never the column, so the filter stays a plain
comparison that Parquet and JDBC scans can push down.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

_FORMAT = "%Y-%m-%d %H:%M:%S"

# A window from here has every row with a change time: the filter asks for nothing else (see ``changed_from``).
EARLIEST = "0001-01-01 00:00:00"


def parse_instant(value: str | dt.datetime | dt.date) -> dt.datetime:
    """Validate an instant given as text or datetime; naive, second precision kept."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, str):
        text = value.strip()
        for fmt in (_FORMAT, "%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d"):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                continue
    raise ValueError(f"not a timestamp: {value!r}")


def instant_text(value: str | dt.datetime | dt.date) -> str:
    return parse_instant(value).isoformat(sep=" ")


def time_literal(value: str | dt.datetime | dt.date, dtype: DataType | None = None) -> Column:
    """A literal instant of ``dtype`` (zoned timestamp by default)."""
    target = dtype if isinstance(dtype, (TimestampType, TimestampNTZType)) else TimestampType()
    return F.lit(instant_text(value)).cast(target)


def lookback_cutoff(run_time: str | dt.datetime, lag_days: int) -> dt.datetime:
    """Midnight of the run's date minus ``lag_days``: lag 7 covers seven full days plus today."""
    if lag_days is None or int(lag_days) < 0:
        raise ValueError(f"lag must be a non-negative number of days, got {lag_days!r}")
    run = parse_instant(run_time)
    day = run.date() - dt.timedelta(days=int(lag_days))
    return dt.datetime(day.year, day.month, day.day)
