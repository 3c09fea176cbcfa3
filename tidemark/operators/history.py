"""Row-version history: snapshots, validity ranges and comparisons with staging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.keys import comparable, key_match, quoted
from tidemark.functions.timecols import time_literal
from tidemark.operators.dedupe import latest_order, latest_per_key


def as_of(df: DataFrame, keys: Sequence[str], modified: str, instant) -> DataFrame:
    """Each key's latest row changed at or before ``instant``; keys first seen later are absent."""
    bound = time_literal(instant, df.schema[modified].dataType)
    return latest_per_key(df.where(F.col(modified) <= bound), keys, modified)


def versions(df: DataFrame, keys: Sequence[str], modified: str) -> DataFrame:
    """One row per key and distinct change time, the greatest by the remaining columns."""
    dated = df.where(F.col(modified).isNotNull())
    return latest_per_key(dated, [*keys, modified], modified, latest_order(df.columns, modified))


def validity_ranges(df: DataFrame, keys: Sequence[str], modified: str, carry: Sequence[str]) -> DataFrame:
    """Versions as ranges: valid from their change time until the next version's.

    The last version has no end and is current.  Ranges of one key never
    overlap and leave no gaps.

    A key may hold a large share of all versions, so the ordered work is
    split by calendar day of the change: the next version is found inside
    each (key, day) slice, and a slice's last version takes the first
    change of the key's next active day.  That second step orders one row
    per active day, so no task receives a whole hot key.
    """
    v = versions(df, keys, modified).withColumn("__day", F.to_date(F.col(modified)))
    in_day = Window.partitionBy(*keys, "__day").orderBy(F.col(modified))
    v = v.withColumn("__next", F.lead(F.col(modified)).over(in_day))
    days = v.groupBy(*keys, "__day").agg(F.min(modified).alias("__first"))
    by_day = Window.partitionBy(*keys).orderBy(F.col("__day"))
    days = days.select(*keys, "__day", F.lead("__first").over(by_day).alias("__next_day"))
    last = v.where(F.col("__next").isNull()).join(days, [*keys, "__day"], "left")
    inner = v.where(F.col("__next").isNotNull()).withColumn("__next_day", F.lit(None).cast(v.schema[modified].dataType))
    nxt = F.coalesce(F.col("__next"), F.col("__next_day"))
    return inner.unionByName(last).select(
        *keys,
        F.col(modified).alias("valid_from"),
        nxt.alias("valid_to"),
        *carry,
        nxt.isNull().alias("is_current"),
    )


def _row_hash(rows: DataFrame, columns: Sequence[str]) -> str:
    """SQL text of a 128-bit hash of the columns; hashing skips NULLs, so each value goes with whether it is one."""
    values = [f"{comparable(quoted(c), rows.schema[c].dataType)}, {quoted(c)} IS NULL" for c in columns]
    return "struct(" + ", ".join(f"xxhash64({', '.join([str(seed), *values])})" for seed in (1, 2)) + ")"


def reconcile(staged: DataFrame, current: DataFrame, keys: Sequence[str], compare: Sequence[str], modified: str) -> DataFrame:
    """Keys where staging and the source's current rows disagree.

    ``status`` is ``missing_in_staging``, ``stale`` (a compared column
    differs, NULL equal to NULL) or ``only_in_staging``.  Both inputs hold
    one row per key, so the full outer join matches at most one row per
    side.  Columns of equal types are compared by a 128-bit hash, so the join
    moves no whole rows.
    """
    alike = [x for x in compare if x not in keys and staged.schema[x].dataType == current.schema[x].dataType]
    names = list(dict.fromkeys([*keys, modified, *[x for x in compare if x not in alike]]))
    side = {c: i for i, c in enumerate(names)}
    s = staged.selectExpr(*[f"{quoted(c)} AS s{side[c]}" for c in names], f"{_row_hash(staged, alike)} AS s_hash", "true AS s_in")
    c = current.selectExpr(*[f"{quoted(x)} AS c{side[x]}" for x in names], f"{_row_hash(current, alike)} AS c_hash", "true AS c_in")
    j = s.join(c, key_match([s[f"s{side[k]}"] for k in keys], [c[f"c{side[k]}"] for k in keys]), "full")
    differs = " OR ".join(["s_hash != c_hash", *[f"NOT (s{side[x]} <=> c{side[x]})" for x in compare if x not in alike]])
    status = (
        "CASE WHEN s_in IS NULL THEN 'missing_in_staging' WHEN c_in IS NULL THEN 'only_in_staging' "
        f"WHEN {differs} THEN 'stale' END AS status"
    )
    return j.selectExpr(
        *[f"coalesce(s{side[k]}, c{side[k]}) AS {quoted(k)}" for k in keys],
        status,
        f"s{side[modified]} AS {quoted('staged_' + modified)}",
        f"c{side[modified]} AS {quoted('source_' + modified)}",
    ).where(F.col("status").isNotNull())


def missing_from_snapshot(staged: DataFrame, snapshot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Staged rows whose key a later full snapshot no longer has."""
    present = snapshot.select(*keys).distinct()
    return staged.join(present, list(keys), "left_anti")
