"""Stream source changes into a raw table.

Rows are filtered by the cutoff and stamped with the micro-batch's
processing time (``current_timestamp()`` is fixed per micro-batch and
stays the same when a batch is replayed).  The sink is a Parquet folder
whose commit log makes every source row land exactly once, even across
restarts; it is registered as the raw table on first use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.filters import modified_since
from tidemark.sources.tables import TableStore
from tidemark.spec import STAMP_COLUMN


def raw_stream_rows(stream: DataFrame, modified_col: str, cutoff) -> DataFrame:
    """Changed rows of a stream with their arrival stamp."""
    return modified_since(stream, modified_col, cutoff).withColumn(STAMP_COLUMN, F.current_timestamp())


def start_raw_stream(
    stream: DataFrame,
    store: TableStore,
    table: str,
    *,
    cutoff,
    checkpoint: str,
    modified_col: str = "ModifiedDate",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start appending a table's change stream to ``raw_<table>``.

    With ``available_now`` the query processes what has arrived, in as
    many micro-batches as the source's rate limit gives, and stops.  A raw
    table that a batch load keeps elsewhere is refused: its readers would not
    see the streamed rows.
    """
    name = store.layout.raw_table(table)
    store.ensure_namespace("raw")
    path = f"{store.layout.namespace_location('raw')}/raw_{table}_stream"
    rows = raw_stream_rows(stream, modified_col, cutoff)
    if not store.exists(name):
        store.spark.catalog.createTable(name, path=path, source="parquet", schema=rows.schema)
    elif not store.location(name).rstrip("/").endswith(f"/{store.layout.namespace('raw')}/raw_{table}_stream"):
        raise RuntimeError(f"{name} is loaded in batches; stream into another owner's or environment's layout")
    writer = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.queryName(f"raw_{table}_{store.layout.owner}").start()
