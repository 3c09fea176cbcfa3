"""Staging tables split by ranges of their merge key.

A table's first key column, when it is an integer, deals its rows into ranges
of equal width; each range is a partition with a folder of its own.  A load
reads and rewrites only the ranges its batch has keys in.  New keys usually
continue the old ones, so a daily batch touches the newest ranges and the rest
keep their files.  Tables whose first key is no integer have one range.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

RANGE_COLUMN = "key_range"
# A first load that would need more ranges gets wider ones: every task of a load can write a file to each range.
MOST_RANGES = 32

KEY_PROPERTY, WIDTH_PROPERTY, LOAD_PROPERTY = "staging.range_key", "staging.range_width", "staging.last_load"


@dataclass(frozen=True)
class KeyRanges:
    """How a table's rows are dealt into ranges; ``last_load`` names the load that wrote it last."""

    key: str
    width: int
    last_load: str = ""

    def of(self, column: str) -> Column:
        """The range of a key column's values; null keys share one with the highest negative ones."""
        if not self.width:
            return F.lit(0).cast("long")
        return F.coalesce(F.expr(f"`{column}` div {self.width} - int(`{column}` < 0)"), F.lit(-1)).cast("long")

    def touched(self, rows: DataFrame, column: str) -> list[int]:
        """The ranges that rows belong to; reads only the key column."""
        if not self.width:
            return [0]
        return sorted(r[0] for r in rows.select(self.of(column).alias("r")).distinct().collect())


def fitting_ranges(rows: DataFrame, column: str, key: str, count: int, range_rows: int) -> KeyRanges:
    """Ranges of about ``range_rows`` rows each for a table that starts with these ``count`` rows.

    ``column`` is what the rows call the staging column ``key``.
    """
    if not isinstance(rows.schema[column].dataType, IntegralType):
        return KeyRanges(key, 0)
    low, high = rows.agg(F.min(column), F.max(column)).first()
    keys = high - low + 1 if low is not None else 1
    return KeyRanges(key, max(1, keys * max(range_rows, count // MOST_RANGES) // max(count, 1)))
