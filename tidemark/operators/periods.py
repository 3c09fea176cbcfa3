"""Events dealt into periods that last until the next one begins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def period_totals(events: DataFrame, periods: DataFrame, key: str, time: str, start: str, amount: str) -> DataFrame:
    """(key, start, events, total) for every period of ``periods`` (key, start).

    A period runs from its start, inclusive, to the same key's next start,
    exclusive; the last one has no end.  Every event counts in one period at
    most: not at all without a key or time, or before the key's first start.
    Periods without events have 0 of both.

    Events are added up by key and time before they meet the periods, so a key
    with most of the events sends few rows.  A key's starts travel as one list,
    and each event row picks its own from it instead of meeting all of them.
    """
    added = events.groupBy(key, time).agg(F.count("*").alias("events"), F.sum(amount).alias("total"))
    starts = periods.groupBy(key).agg(F.collect_set(start).alias("starts"))
    begun = F.array_max(F.filter("starts", lambda s: s <= F.col(time)))
    dealt = added.join(starts, key).select(key, begun.alias(start), "events", "total").where(F.col(start).isNotNull())
    every = periods.select(key, start).distinct().select(key, start, F.lit(0).cast("long").alias("events"), F.lit(0).cast(events.schema[amount].dataType).alias("total"))
    return every.union(dealt).groupBy(key, start).agg(F.sum("events").alias("events"), F.coalesce(F.sum("total"), F.lit(0)).alias("total"))
