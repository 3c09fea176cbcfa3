"""Keep a staging table current from a change stream.

Each micro-batch is stamped, mapped, reduced to the latest row per key
and upserted; a staged row is replaced only by a batch row that is not
lower in the latest-row order, so a version arriving late cannot undo a
newer one, and a replayed micro-batch rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.timecols import EARLIEST
from tidemark.operators.filters import modified_since
from tidemark.plans.stage import stage_table
from tidemark.sources.tables import TableStore
from tidemark.spec import STAMP_COLUMN, PipelineSpec

# Larger micro-batches are shuffled: broadcasting each would pass the whole stream through the driver.
BROADCAST_BYTES = 1 << 20


def start_staging_stream(
    stream: DataFrame,
    store: TableStore,
    pipeline: PipelineSpec,
    table: str,
    *,
    checkpoint: str,
    cutoff=EARLIEST,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    spec = pipeline.table(table)
    stamped = modified_since(stream, spec.modified_col, cutoff).withColumn(STAMP_COLUMN, F.current_timestamp())

    def load(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            stage_table(store, pipeline, spec, raw=batch, dedupe=True, keep_newer=True, record=False, broadcast_bytes=BROADCAST_BYTES)
        finally:
            batch.unpersist()

    writer = stamped.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.queryName(f"stg_{table}_{store.layout.owner}").start()
