"""Data-quality measures over source tables, all single-pass aggregations.

Every measure aggregates before it joins or shuffles whole rows, so a
value that holds a large share of a table (a hot product, a default
offer) is combined map-side and never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.keys import all_not_null, quoted
from tidemark.functions.timecols import time_literal


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def hours_between(start, end):
    """``end - start`` in hours, exact to the microsecond and free of time zone shifts."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / 3.6e9


def _key_value(keys: Sequence[str]):
    """One value per key; a struct compares NULL parts as equal values."""
    return F.struct(*[F.col(f"`{k}`") for k in keys])


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column: rows, NULLs and distinct non-NULL values (exact, values as stored)."""
    fields = df.schema.fields
    aggs = ["count(1) AS __rows"]
    for i, f in enumerate(fields):
        aggs += [f"count({quoted(f.name)}) AS __n{i}", f"count(DISTINCT {quoted(f.name)}) AS __d{i}"]
    one = df.selectExpr(*aggs)
    stacked = ", ".join(
        f"named_struct('column_name', {_text(f.name)}, 'filled', __n{i}, 'distinct_values', __d{i})"
        for i, f in enumerate(fields)
    )
    return one.selectExpr("__rows AS rows", f"explode(array({stacked})) AS c").select(
        F.lit(table).alias("table_name"),
        F.col("c.column_name").alias("column_name"),
        F.col("rows"),
        (F.col("rows") - F.col("c.filled")).alias("nulls"),
        F.col("c.distinct_values").alias("distinct_values"),
    )


def key_uniqueness(df: DataFrame, keys: Sequence[str], table: str) -> DataFrame:
    """How far ``keys`` is from unique: keys held twice or more, rows in them, exact repeat rows."""
    per_key = df.groupBy(_key_value(keys).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    key_part = per_key.agg(
        F.count_if(F.col("n") >= 2).alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col("n") >= 2, F.col("n"))), F.lit(0)).alias("rows_in_duplicates"),
    )
    per_row = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("n"))
    row_part = per_row.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("exact_repeat_rows"))
    both = key_part.withColumn("exact_repeat_rows", F.lit(None).cast("bigint")).unionByName(
        row_part.withColumn("duplicate_keys", F.lit(None).cast("bigint")).withColumn(
            "rows_in_duplicates", F.lit(None).cast("bigint")
        )
    )
    return both.agg(
        F.max("duplicate_keys").alias("duplicate_keys"),
        F.max("rows_in_duplicates").alias("rows_in_duplicates"),
        F.max("exact_repeat_rows").alias("exact_repeat_rows"),
    ).select(F.lit(table).alias("table_name"), "*")


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, relation: str) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent row, and their distinct values.

    The child is first reduced to one row per referenced value with its
    row count, so the anti join sees distinct values only.
    """
    refs = child.where(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    keys = parent.where(F.col(parent_col).isNotNull()).select(F.col(parent_col).alias("p")).distinct()
    # An outer join filtered on the missing side, not an anti join: the
    # optimizer would push an anti join below the aggregate and join the raw
    # child rows, hot values included.
    lost = refs.join(keys, refs["v"] == keys["p"], "left").where(F.col("p").isNull())
    return lost.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_values"),
    ).select(F.lit(relation).alias("relation"), "orphan_rows", "orphan_values")


def freshness(df: DataFrame, modified: str, run_time, table: str) -> DataFrame:
    """Latest change not after the run, hours since it, and counts of future and undated rows."""
    run = time_literal(run_time, df.schema[modified].dataType)
    m = F.col(modified)
    agg = df.agg(
        F.max(F.when(m <= run, m)).alias("latest_change"),
        F.count_if(m > run).alias("future_rows"),
        F.count_if(m.isNull()).alias("undated_rows"),
    )
    gap = hours_between(F.col("latest_change"), run)
    return agg.select(F.lit(table).alias("table_name"), "latest_change", gap.alias("staleness_hours"), "future_rows", "undated_rows")


def daily_volume(df: DataFrame, keys: Sequence[str], modified: str, table: str) -> DataFrame:
    """Rows and distinct keys per calendar day of the change time; undated rows left out."""
    return (
        df.where(F.col(modified).isNotNull())
        .groupBy(F.to_date(F.col(modified)).alias("change_date"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(_key_value(keys)).alias("keys"))
        .select(F.lit(table).alias("table_name"), "change_date", "rows", "keys")
    )


def key_hashes(df: DataFrame, keys: Sequence[str], table: str) -> DataFrame:
    """``(table_name, h)``: a 64-bit hash of each complete key, NULL where a key part is NULL."""
    h = F.when(all_not_null(keys), F.xxhash64(*[F.col(f"`{k}`") for k in keys]))
    return df.select(F.lit(table).alias("table_name"), h.alias("h"))


def distinct_keys_estimate(hashes: DataFrame, size: int = 14) -> DataFrame:
    """Per table: estimated distinct complete keys (a theta sketch over key hashes) and exact rows.

    The sketch keeps up to ``2 ** size`` hashes, so it is exact for fewer
    keys and within about 1% beyond.  All tables share one grouped aggregate.
    """
    keys = F.expr(f"theta_sketch_estimate(theta_sketch_agg(h, {size}))")
    return hashes.groupBy("table_name").agg(F.coalesce(keys, F.lit(0)).cast("double").alias("approx_keys"), F.count(F.lit(1)).alias("rows"))


def delay_quantiles(df: DataFrame, start: str, end: str, levels: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Quantiles of ``end - start`` in hours, rows where both are set; rank error about 1/accuracy."""
    hours = hours_between(F.col(start), F.col(end))
    valid = df.where(F.col(start).isNotNull() & F.col(end).isNotNull()).select(hours.alias("d"))
    agg = valid.agg(F.percentile_approx("d", list(levels), accuracy).alias("qs"), F.count(F.lit(1)).alias("rows"))
    return agg.select(
        F.posexplode(F.col("qs")).alias("i", "delay_hours"), "rows"
    ).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in levels]), F.col("i") + 1).alias("q"), "delay_hours", "rows"
    )


def heavy_values(df: DataFrame, col: str, total_rows: int, min_share: float, table: str) -> DataFrame:
    """Values holding at least ``min_share`` of the rows, with their share.

    Counts are exact and combined map-side; only values above the share
    survive the filter.
    """
    counts = df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.lit(max(total_rows, 1))
    return counts.where(share >= F.lit(min_share)).select(
        F.lit(table).alias("table_name"), F.col("value").alias(col), share.alias("share")
    )


def volume_anomalies(volume: DataFrame, through, history_days: int = 28, min_history: int = 7, threshold: float = 4.0, year: int = 364) -> DataFrame:
    """Days whose change volume departs from what the preceding days predict.

    Every calendar day from a table's first change up to ``through`` (the last
    day to judge, a date) gets a row, so a table that stops keeps being judged;
    later days, such as those of rows dated in the future, get none.

    A day's ``score`` is the distance of log(1 + rows) from its mean over the
    ``history_days`` days before, in standard deviations.  Quiet days, those
    without a row, are also judged together with the quiet days just before
    them (``quiet_days`` counts them): from how often the table was quiet in
    the ``year`` days up to its last change follows how likely so many in a
    row are, and that likelihood as standard deviations is the score if it is
    further out.  So a table of few changes a day that stops is flagged after
    some days, and stays flagged, while one that rarely changes may rest.
    Nothing is flagged, and no silence judged, on less than ``min_history``
    days.

    The windows run over a table's days, so their size is bounded by the
    calendar, not by the row count.
    """
    last = F.lit(through).cast("date")
    volume = volume.where(F.col("change_date") <= last)
    first = volume.groupBy("table_name").agg(F.min("change_date").alias("first"))
    calendar = first.select("table_name", F.explode(F.sequence("first", last)).alias("change_date"))
    rows = F.coalesce("rows", F.lit(0).cast("long"))
    days = calendar.join(volume, ["table_name", "change_date"], "left").select(
        "table_name", "change_date", rows.alias("rows"), F.log1p(rows.cast("double")).alias("y"), F.unix_date("change_date").cast("long").alias("day")
    )
    by_day = Window.partitionBy("table_name").orderBy("day")
    before, past_year, so_far = by_day.rangeBetween(-history_days, -1), by_day.rangeBetween(1 - year, 0), by_day.rowsBetween(Window.unboundedPreceding, 0)
    busy = F.col("rows") > 0
    # Counted with half a quiet day more, so that a table never quiet so far has a chance to be.
    known = F.count(F.lit(1)).over(past_year)
    quiet_share = F.when(known >= min_history, (F.count_if(~busy).over(past_year) + 0.5) / (known + 1)).otherwise(1.0)
    judged = days.select(
        "*", F.count(F.lit(1)).over(before).alias("history"), F.avg("y").over(before).alias("mean"), F.stddev_pop("y").over(before).alias("spread"),
        quiet_share.alias("quiet_share"), F.max(F.when(busy, F.col("day"))).over(so_far).alias("last_busy"),
    ).withColumns({"quiet_days": F.col("day") - F.col("last_busy"), "quiet_share": F.last(F.when(busy, F.col("quiet_share")), True).over(so_far)})
    departure = (F.col("y") - F.col("mean")) / F.greatest("spread", F.lit(0.25))
    silence = -F.sqrt(-2 * F.col("quiet_days") * F.ln("quiet_share"))
    score = F.when(busy, departure).otherwise(F.least(departure, silence))
    return judged.select(
        "table_name",
        "change_date",
        "rows",
        F.round(F.expm1("mean"), 2).alias("expected_rows"),
        "quiet_days",
        F.round(score, 3).alias("score"),
        F.coalesce((F.col("history") >= min_history) & (F.abs(score) > threshold), F.lit(False)).alias("is_anomaly"),
    )
