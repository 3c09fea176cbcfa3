"""Change traffic per hour of change time, from a stream.

Each micro-batch's rows are counted per hour and entity and stored as the
part of that micro-batch, which a replay replaces.  The hourly view sums the
parts, so the stream keeps no state and rows arriving late, even by months,
still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.sources.tables import TableStore


def start_hourly_counts(
    stream: DataFrame,
    store: TableStore,
    name: str,
    *,
    time_col: str,
    entity_col: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start counting rows per (hour of ``time_col``, ``entity_col``) into table ``name``.

    A table belongs to one checkpoint, whose micro-batch numbers name its parts.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        hour = F.window(F.col(time_col), "1 hour").alias("w")
        counts = batch.where(F.col(time_col).isNotNull()).groupBy(hour, F.col(entity_col).alias("entity")).agg(F.count(F.lit(1)).alias("rows"))
        store.replace_part(counts.select("w.start", "w.end", "entity", "rows").toDF("window_start", "window_end", "entity", "rows"), name, "batch_id", batch_id)

    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_change_counts(parts: DataFrame) -> DataFrame:
    """Rows and distinct entities per hour window, over the parts of all micro-batches."""
    per_entity = parts.groupBy("window_start", "window_end", "entity").agg(F.sum("rows").alias("rows"))
    return per_entity.groupBy("window_start", "window_end").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("orders")
    )
