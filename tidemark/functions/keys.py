"""Key predicates: equality matching and NULL handling.

Merge keys compare with ``=``, so a NULL key part never matches anything;
change detection compares values with ``<=>`` so NULL equals NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType


def quoted(name: str) -> str:
    """A column name as a SQL identifier, safe for any characters."""
    return "`" + name.replace("`", "``") + "`"


def has_map(dtype: DataType) -> bool:
    return "map<" in dtype.simpleString()


def comparable(value: str, dtype: DataType, depth: int = 0) -> str:
    """SQL text of ``value`` in a form that Spark can compare and order: maps become their sorted entries."""
    if not has_map(dtype):
        return value
    x = f"x{depth}"
    if isinstance(dtype, MapType):
        entry = f"struct({x}.key AS key, {comparable(f'{x}.value', dtype.valueType, depth + 1)} AS value)"
        return f"array_sort(transform(map_entries({value}), {x} -> {entry}))"
    if isinstance(dtype, ArrayType):
        return f"transform({value}, {x} -> {comparable(x, dtype.elementType, depth + 1)})"
    parts = [f"{comparable(f'{value}.{quoted(f.name)}', f.dataType, depth)} AS {quoted(f.name)}" for f in dtype.fields]
    return f"if({value} IS NULL, NULL, struct({', '.join(parts)}))"


def key_match(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """``l1 = r1 AND l2 = r2 ...``: never true when a key part is NULL."""
    return reduce(lambda a, b: a & b, [lc == rc for lc, rc in zip(left, right, strict=True)])


def any_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def all_not_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def rows_differ(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any pair differs, NULL equal to NULL."""
    return reduce(lambda a, b: a | b, [~lc.eqNullSafe(rc) for lc, rc in zip(left, right, strict=True)])
