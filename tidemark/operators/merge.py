"""Keyed upsert of a batch into a target table, as a DataFrame expression.

Semantics (a type 1 slowly changing dimension, like ``MERGE ... WHEN
MATCHED UPDATE * WHEN NOT MATCHED INSERT *``):

* a target row whose key equals a batch row's key is replaced whole by
  that batch row, NULLs included, even if the batch row is older;
* a batch row whose key matches no target row is inserted;
* every other target row is kept unchanged.

Keys compare with ``=``, so a NULL key part never matches: such batch
rows are always inserted.  A key repeated in the target yields one copy of
the batch row per target row.  Several batch rows meeting one target row
make the merge ambiguous; ``ambiguous_matches`` finds them so the caller
can refuse the merge before writing.

Plan::

    joined   = target LEFT JOIN batch ON keys          (target streams)
    updated  = per joined row: batch values if matched, else target values
    inserted = batch LEFT ANTI JOIN (target keys that can match)
    result   = updated UNION ALL inserted

With a batch small enough to broadcast (the caller measures it), the
target is never shuffled: both joins build on the batch, and the keys
that met a target row come from the broadcast join.  Otherwise the whole
target is shuffled once for the outer join, and its distinct keys (only
the key columns, reduced map-side) once more for the anti join.  A left
outer join keeps only batch rows in the build buffer, and adaptive
execution can split a target partition that a hot key makes large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.keys import all_not_null, comparable, key_match, quoted

_HIT = "__matched"

KEPT, UPDATED, UNCHANGED, INSERTED = "kept", "updated", "unchanged", "inserted"


class SchemaDriftError(ValueError):
    """The batch's columns or types differ from the target's."""

    def __init__(self, differences: list[tuple[str, str, str | None, str | None]]):
        self.differences = differences
        text = "; ".join(f"{c}: {i} ({a} -> {b})" for c, i, a, b in differences)
        super().__init__(f"batch schema differs from the target: {text}")


class AmbiguousMatchError(ValueError):
    """Several batch rows would replace one target row."""

    def __init__(self, report: DataFrame, sample: list):
        self.report = report
        super().__init__(f"several batch rows match one target row for keys such as {sample}")


def schema_differences(target_fields, batch_fields) -> list[tuple[str, str, str | None, str | None]]:
    """Differences by exact column name, ignoring nullability.

    Returns ``(column, issue, target_type, batch_type)`` with issue
    ``type_changed``, ``missing`` (in the target only) or ``added`` (in the
    batch only), types in Spark's simple form.
    """
    t = {f.name: f.dataType.simpleString() for f in target_fields}
    b = {f.name: f.dataType.simpleString() for f in batch_fields}
    out = []
    for name, ttype in t.items():
        if name not in b:
            out.append((name, "missing", ttype, None))
        elif b[name] != ttype:
            out.append((name, "type_changed", ttype, b[name]))
    for name, btype in b.items():
        if name not in t:
            out.append((name, "added", None, btype))
    return out


def require_same_schema(target: DataFrame, batch: DataFrame) -> None:
    diffs = schema_differences(target.schema.fields, batch.schema.fields)
    if diffs:
        raise SchemaDriftError(diffs)


def _any_differs(target: DataFrame, columns: Sequence[str], other: dict[str, str]) -> str:
    """SQL text: some column differs from its renamed counterpart, NULL equal to NULL."""
    pairs = [(comparable(quoted(c), target.schema[c].dataType), comparable(other[c], target.schema[c].dataType)) for c in columns]
    return " OR ".join(f"NOT ({a} <=> {b})" for a, b in pairs) or "false"


def _batch_names(cols: Sequence[str]) -> dict[str, str]:
    return {c: f"__b{i}" for i, c in enumerate(cols)}


def upsert_with_actions(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    *,
    compare: Sequence[str] | None = None,
    broadcast_batch: bool = False,
    keep_newer: Sequence[str] | None = None,
) -> DataFrame:
    """The upsert result plus an ``action`` column per output row.

    ``action`` is ``kept`` (target row without a batch row), ``updated`` or
    ``unchanged`` (target row replaced; ``compare`` columns differ or not,
    NULL equal to NULL) or ``inserted``.  With ``keep_newer`` (a column
    ordering), a matched target row is replaced only if the batch row is
    not lower by that ordering, so a late, older version cannot undo a
    newer one.
    """
    require_same_schema(target, batch)
    cols = target.columns
    missing_keys = [k for k in keys if k not in cols]
    if missing_keys:
        raise ValueError(f"merge key column(s) not in the table: {missing_keys}")
    compare = list(compare) if compare is not None else cols
    bn = _batch_names(cols)
    # Expressions are written as SQL text so each projection is one call into
    # the JVM, however many columns the table has.
    b = batch.selectExpr(*[f"{quoted(c)} AS {bn[c]}" for c in cols], f"true AS {_HIT}")
    if broadcast_batch:
        b = F.broadcast(b)
    joined = target.join(b, key_match([target[quoted(k)] for k in keys], [b[bn[k]] for k in keys]), "left")

    hit = f"{_HIT} IS NOT NULL"
    take = hit
    if keep_newer:
        new, old = (", ".join(comparable(name(c), target.schema[c].dataType) for c in keep_newer) for name in (bn.get, quoted))
        newer = f"struct({new}) >= struct({old})"
        take = f"({hit} AND {newer})"
    differs = _any_differs(target, compare, bn)
    action = (
        f"CASE WHEN NOT {take} THEN '{KEPT}' WHEN {differs} THEN '{UPDATED}' ELSE '{UNCHANGED}' END AS action"
    )
    updated = joined.selectExpr(
        *[f"CASE WHEN {take} THEN {bn[c]} ELSE {quoted(c)} END AS {quoted(c)}" for c in cols], action
    )
    hit = F.col(_HIT).isNotNull()
    if broadcast_batch:
        # Keys of the (small) batch that met a target row, found without shuffling the target.
        met = F.broadcast(joined.where(hit).select(*[F.col(bn[k]).alias(k) for k in keys]).distinct())
    else:
        # Distinct target keys, reduced map-side; only the key columns are read and shuffled.
        met = target.where(all_not_null(keys)).select(*[F.col(f"`{k}`") for k in keys]).distinct()
    inserted = batch.join(met, [batch[quoted(k)] == met[quoted(k)] for k in keys], "left_anti").selectExpr(
        *[quoted(c) for c in cols], f"'{INSERTED}' AS action"
    )
    return updated.union(inserted)


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    *,
    broadcast_batch: bool = False,
    keep_newer: Sequence[str] | None = None,
) -> DataFrame:
    """The target after merging the batch by ``keys`` (see module docstring)."""
    out = upsert_with_actions(target, batch, keys, broadcast_batch=broadcast_batch, keep_newer=keep_newer)
    return out.drop("action")


def ambiguous_matches(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys present in the target that two or more batch rows carry, with ``batch_rows``.

    Exact repeats count separately; NULL key parts never match.  The batch
    is aggregated first (map-side combined), so a hot key costs one row
    per task in the shuffle.
    """
    key_cols = [F.col(f"`{k}`") for k in keys]
    multi = (
        batch.where(all_not_null(keys))
        .groupBy(*key_cols)
        .agg(F.count(F.lit(1)).alias("batch_rows"))
        .where(F.col("batch_rows") >= 2)
    )
    staged = target.select(*key_cols).where(all_not_null(keys)).distinct()
    return multi.join(staged, list(keys), "left_semi")


def change_log(staged: DataFrame, batch: DataFrame, keys: Sequence[str], modified: str, compare: Sequence[str]) -> DataFrame:
    """One row per batch key: ``insert``, ``update`` or ``unchanged`` against the staged rows it meets.

    ``previous_modified_date`` is the staged change time (NULL for an
    insert), ``modified_date`` the batch's.
    """
    cols = staged.columns
    bn = _batch_names(cols)
    t = staged.selectExpr(*[f"{quoted(c)} AS {bn[c]}" for c in cols], f"true AS {_HIT}")
    joined = batch.join(t, key_match([batch[quoted(k)] for k in keys], [t[bn[k]] for k in keys]), "left")
    differs = _any_differs(staged, compare, bn)
    per_row = joined.selectExpr(
        *[quoted(k) for k in keys],
        f"{_HIT} IS NOT NULL AS __met",
        f"({_HIT} IS NOT NULL AND ({differs})) AS __diff",
        f"{bn[modified]} AS __prev",
        f"{quoted(modified)} AS __mod",
    )
    out = per_row.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(
        F.max("__met").alias("__met"),
        F.max("__diff").alias("__diff"),
        F.max("__prev").alias("previous_modified_date"),
        F.max("__mod").alias("modified_date"),
    )
    action = F.when(~F.col("__met"), F.lit("insert")).when(F.col("__diff"), F.lit("update")).otherwise(F.lit("unchanged"))
    return out.select(*[F.col(f"`{k}`") for k in keys], action.alias("action"), "previous_modified_date", "modified_date")
