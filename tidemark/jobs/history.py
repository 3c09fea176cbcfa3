"""History jobs: snapshots, version ranges, reconciliation and schedule replays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.context import RUN_TIME, job_context
from tidemark.jobs.staging import first_load, run_once
from tidemark.mapping import sales_pipeline
from tidemark.operators import history
from tidemark.operators.dedupe import latest_per_key
from tidemark.operators.projection import rename_mapped
from tidemark.plans.replay import chunked_backfill as backfill_in_windows
from tidemark.plans.replay import daily_runs, month_windows, replay_daily
from tidemark.sources.files import FolderSource
from tidemark.sources.views import SourceAsOf

_SALES = sales_pipeline()
_HEADER = _SALES.table("sales_order_header")


def _headers(spark: SparkSession, source_dir: str) -> DataFrame:
    return rename_mapped(FolderSource(spark, source_dir).read("sales_order_header"), _HEADER)


def _current(df: DataFrame) -> DataFrame:
    """Each key's latest row among rows with a change time."""
    return latest_per_key(df.where(F.col("modified_date").isNotNull()), _HEADER.keys, "modified_date")


def as_of_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order headers as they stood at 2024-06-30 23:59:59, rebuilt from captured versions."""
    return history.as_of(_headers(spark, source_dir), _HEADER.keys, "modified_date", "2024-06-30 23:59:59")


def scd2_validity_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header versions as validity ranges per order: from each change until the next."""
    return history.validity_ranges(
        _headers(spark, source_dir), _HEADER.keys, "modified_date", ["revision_number", "status", "total_due"]
    )


def history_versions_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cart item: distinct versions, first creation, last change and the latest quantity."""
    df = FolderSource(spark, source_dir).read("shopping_cart_item")
    return df.groupBy(F.col("ShoppingCartItemID").alias("shopping_cart_item_id")).agg(
        F.count_distinct("ModifiedDate").alias("versions"),
        F.min("DateCreated").alias("first_created"),
        F.max("ModifiedDate").alias("last_modified"),
        F.max(F.struct("ModifiedDate", "Quantity"))["Quantity"].alias("last_quantity"),
    )


def source_staging_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys where staging (after the daily 7-day look-back) disagrees with the source's current rows."""
    ctx = job_context(spark, source_dir, "source_staging_reconciliation")
    first_load(ctx, "sales_order_header")
    run_once(ctx, "sales_order_header", run_time=RUN_TIME, cutoff=None)
    staged = ctx.store.read(ctx.staging("sales_order_header"))
    current = _current(rename_mapped(ctx.source.read("sales_order_header"), _HEADER))
    out = history.reconcile(staged, current, _HEADER.keys, _HEADER.staging_columns, "modified_date")
    return out.select("sales_order_id", "status", "staged_modified_date", "source_modified_date")


def daily_schedule_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging left by daily 13:45 look-back runs from 2024-12-20 to 2025-01-06."""
    ctx = job_context(spark, source_dir, "daily_schedule_backtest")
    runs = daily_runs(dt.date(2024, 12, 20), dt.date(2025, 1, 6), dt.time(13, 45))
    replay_daily(ctx.source, ctx.store, ctx.pipeline, "sales_order_header", runs)
    return ctx.store.read(ctx.staging("sales_order_header"))


def outage_recovery_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders left stale or missing by the daily schedule after a ten-day outage."""
    ctx = job_context(spark, source_dir, "outage_recovery_backtest")
    runs = daily_runs(dt.date(2024, 12, 20), dt.date(2025, 1, 6), dt.time(13, 45))
    down = [dt.date(2024, 12, 22) + dt.timedelta(days=i) for i in range(10)]
    replay_daily(ctx.source, ctx.store, ctx.pipeline, "sales_order_header", runs, failed=down)
    staged = ctx.store.read(ctx.staging("sales_order_header"))
    visible = rename_mapped(SourceAsOf(ctx.source, RUN_TIME).read("sales_order_header"), _HEADER)
    out = history.reconcile(staged, _current(visible), _HEADER.keys, _HEADER.staging_columns, "modified_date")
    return out.where(F.col("status") != "only_in_staging").select(
        "sales_order_id", "staged_modified_date", "source_modified_date"
    )


def chunked_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines backfilled month by month from 2022-12 to 2025-01, each window upserted in turn."""
    ctx = job_context(spark, source_dir, "chunked_backfill")
    backfill_in_windows(ctx.source, ctx.store, ctx.pipeline, "sales_order_detail", month_windows("2022-12", "2025-01"))
    return ctx.store.read(ctx.staging("sales_order_detail"))
