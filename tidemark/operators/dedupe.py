"""Duplicate removal before staging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.keys import comparable, has_map, quoted
from tidemark.functions.ordering import latest_struct


def latest_order(columns: Sequence[str], modified: str) -> list[str]:
    """The change column first, then every other column in the given order."""
    return [modified, *[c for c in columns if c != modified]]


def latest_per_key(df: DataFrame, keys: Sequence[str], modified: str, order: Sequence[str] | None = None) -> DataFrame:
    """One row per key: greatest ``modified``, then greatest remaining columns, NULL lowest.

    Keys group with NULL equal to NULL, so rows whose key has a NULL part
    also collapse to one per distinct key value.  Exact repeats collapse.
    The pick is ``max(struct(...))``, an aggregate, not a window: each map task keeps only its
    best row per key before the shuffle, so a key holding a large share
    of the rows does not land whole on one task.
    """
    cols = df.columns
    ordering = list(order) if order is not None else latest_order(cols, modified)
    missing = [c for c in cols if c not in ordering]
    # Keys are equal within their group, so they decide nothing and need not be shuffled twice.
    fields = [c for c in [*ordering, *missing] if c not in keys] or list(keys)
    latest = f"max({latest_struct(fields)})"
    if any(has_map(f.dataType) for f in df.schema.fields):
        order = ", ".join(comparable(quoted(c), df.schema[c].dataType) for c in fields)
        latest = f"max_by({latest_struct(fields)}, struct({order}))"
    best = df.groupBy(*[F.col(quoted(k)) for k in keys]).agg(F.expr(latest).alias("__latest"))
    # Keys come from the grouping columns, so the result stays hash-partitioned
    # by them and a following join or upsert on the same keys needs no shuffle.
    return best.selectExpr(*[quoted(c) if c in keys else f"__latest.f{fields.index(c)} AS {quoted(c)}" for c in cols])


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """One copy of each distinct whole row, NULL equal to NULL."""
    maps = {f"__entries{i}": f for i, f in enumerate(df.schema.fields) if has_map(f.dataType)}
    if not maps:
        return df.dropDuplicates()
    plain = [f.name for f in df.schema.fields if not has_map(f.dataType)]
    sorted_maps = [f"{comparable(quoted(f.name), f.dataType)} AS {name}" for name, f in maps.items()]
    return df.selectExpr("*", *sorted_maps).dropDuplicates([*plain, *maps]).drop(*maps)
