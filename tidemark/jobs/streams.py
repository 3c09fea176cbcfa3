"""Streaming jobs over a folder where source files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.context import job_context
from tidemark.streaming.extract import start_raw_stream
from tidemark.streaming.monitor import hourly_change_counts, start_hourly_counts
from tidemark.streaming.upsert import start_staging_stream


def _checkpoint(ctx, name: str) -> str:
    return f"{ctx.layout.root}/_checkpoints/{name}"


def stream_extract_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines streamed into raw: rows changed since 2024-12-01 appended with their arrival stamp."""
    ctx = job_context(spark, source_dir, "stream_extract_raw")
    stream = ctx.source.stream("sales_order_detail", max_files_per_trigger=1)
    q = start_raw_stream(
        stream, ctx.store, "sales_order_detail", cutoff="2024-12-01 00:00:00", checkpoint=_checkpoint(ctx, "raw")
    )
    q.awaitTermination()
    spark.catalog.refreshTable(ctx.raw("sales_order_detail"))
    return ctx.store.read(ctx.raw("sales_order_detail"))


def stream_upsert_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order headers streamed into staging: each micro-batch deduplicated and upserted, newest version wins."""
    ctx = job_context(spark, source_dir, "stream_upsert_staging")
    stream = ctx.source.stream("sales_order_header", max_files_per_trigger=1)
    q = start_staging_stream(stream, ctx.store, ctx.pipeline, "sales_order_header", checkpoint=_checkpoint(ctx, "stg"))
    q.awaitTermination()
    return ctx.store.read(ctx.staging("sales_order_header"))


def stream_hourly_change_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-line changes per hour of change time, late rows included: rows and distinct orders."""
    ctx = job_context(spark, source_dir, "stream_hourly_change_counts")
    stream = ctx.source.stream("sales_order_detail", max_files_per_trigger=1)
    name = f"{ctx.layout.namespace('stg')}.sales_order_detail_hourly_orders"
    q = start_hourly_counts(
        stream, ctx.store, name, time_col="ModifiedDate", entity_col="SalesOrderID", checkpoint=_checkpoint(ctx, "hourly")
    )
    q.awaitTermination()
    return hourly_change_counts(ctx.store.read(name))
