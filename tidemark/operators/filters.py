"""Change-window filters on the modification column.

A window from ``EARLIEST`` has no lower bound: it takes every row with a
change time, however old.  All bounds are inclusive and NULL change times never pass, because a
comparison with NULL is never true.  An explicit cutoff is used as given;
a look-back cutoff is floored to midnight.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import EARLIEST, lookback_cutoff, parse_instant, time_literal


def _typed(df: DataFrame, column: str, value):
    if column not in df.columns:
        raise ValueError(f"change column {column} is not in the input")
    return time_literal(value, df.schema[column].dataType)


def changed_from(df: DataFrame, column: str, start) -> Column:
    """``column >= start``, or just that there is a change time when the window starts at ``EARLIEST``.

    Databases whose dates begin later would refuse that instant as a literal.
    """
    bound = _typed(df, column, start)
    return F.col(column).isNotNull() if parse_instant(start) == parse_instant(EARLIEST) else F.col(column) >= bound


def modified_since(df: DataFrame, column: str, cutoff: str | dt.datetime) -> DataFrame:
    """Rows with ``column >= cutoff``; no upper bound, so future-dated rows pass."""
    return df.where(changed_from(df, column, cutoff))


def modified_before(df: DataFrame, column: str, bound: str | dt.datetime) -> DataFrame:
    """Rows with ``column < bound``."""
    return df.where(F.col(column) < _typed(df, column, bound))


def modified_between(df: DataFrame, column: str, cutoff, until) -> DataFrame:
    """Rows with ``cutoff <= column <= until``: the window bounded by the run time."""
    return df.where(changed_from(df, column, cutoff) & (F.col(column) <= _typed(df, column, until)))


def modified_in_window(df: DataFrame, column: str, start, end) -> DataFrame:
    """Rows with ``start <= column < end``."""
    return df.where(changed_from(df, column, start) & (F.col(column) < _typed(df, column, end)))


def modified_lookback(df: DataFrame, column: str, run_time, lag_days: int) -> DataFrame:
    """Rows changed since midnight ``lag_days`` before the run's date."""
    return modified_since(df, column, lookback_cutoff(run_time, lag_days))


def modified_after(df: DataFrame, column: str, instant) -> DataFrame:
    """Rows with ``column > instant`` (strictly later)."""
    return df.where(F.col(column) > _typed(df, column, instant))


def undated(df: DataFrame, column: str) -> DataFrame:
    """Rows with no change time, which no window can ever select."""
    return df.where(F.col(column).isNull())
