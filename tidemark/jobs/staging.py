"""Staging jobs: two incremental runs per table, and the merge variants.

The standard two-run schedule: run 1 (stamped 2024-10-01 00:00) backfills
every row changed before 2024-10-01 and creates staging; run 2 (stamped
2025-01-06 13:45) extracts rows changed since 2024-09-01, an overlapping
window, and upserts them.  Each batch keeps the latest row per merge key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.context import BACKFILL_CUTOFF, FIRST_RUN_TIME, OVERLAP_CUTOFF, RUN_TIME, JobContext, job_context
from tidemark.plans.extract import extract_table
from tidemark.plans.stage import BatchStats, stage_table
from tidemark.sources.views import SourceAsOf


def run_once(ctx: JobContext, table: str, *, source=None, run_time, cutoff, dedupe: bool = True, **kwargs):
    """Extract one window of ``table`` to raw, then stage it."""
    got = extract_table(source or ctx.source, ctx.store, table, run_time=run_time, cutoff=cutoff)
    landed = BatchStats(got.rows, got.bytes, got.max_modified)
    return stage_table(
        ctx.store, ctx.pipeline, ctx.pipeline.table(table), dedupe=dedupe, cutoff=cutoff, run_time=run_time, landed=landed, **kwargs
    )


def first_load(ctx: JobContext, table: str, *, before=FIRST_RUN_TIME, run_time=FIRST_RUN_TIME, dedupe: bool = True):
    """Run 1: everything changed before ``before`` creates staging."""
    past = SourceAsOf(ctx.source, before, inclusive=False)
    return run_once(ctx, table, source=past, run_time=run_time, cutoff=BACKFILL_CUTOFF, dedupe=dedupe)


def two_runs(ctx: JobContext, table: str, *, dedupe: bool = True) -> DataFrame:
    first_load(ctx, table, dedupe=dedupe)
    run_once(ctx, table, run_time=RUN_TIME, cutoff=OVERLAP_CUTOFF, dedupe=dedupe)
    return ctx.store.read(ctx.staging(table))


def _staged(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return two_runs(job_context(spark, source_dir, f"stage_{table}", tables=[table]), table)


def stage_sales_order_header(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order headers kept current by order id over two incremental runs."""
    return _staged(spark, source_dir, "sales_order_header")


def stage_sales_order_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines kept current by (order, line), the largest and most skewed table."""
    return _staged(spark, source_dir, "sales_order_detail")


def stage_sales_order_header_sales_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-to-sales-reason links kept current by (order, reason)."""
    return _staged(spark, source_dir, "sales_order_header_sales_reason")


def stage_shopping_cart_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cart items with the change time in the key, so every version is kept."""
    return _staged(spark, source_dir, "shopping_cart_item")


def stage_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers (source table sales_customer) kept current by customer id."""
    return _staged(spark, source_dir, "sales_customer")


def stage_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores kept current; survey documents pass through unparsed."""
    return _staged(spark, source_dir, "store")


def stage_credit_card(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit cards kept current by card id."""
    return _staged(spark, source_dir, "credit_card")


def stage_person_credit_card(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person-to-card links keyed by the person alone: a later card replaces the earlier one."""
    return _staged(spark, source_dir, "person_credit_card")


def stage_sales_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales territories by territory id, including the column named ``group``."""
    return _staged(spark, source_dir, "sales_territory")


def stage_special_offer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Special offers by offer id."""
    return _staged(spark, source_dir, "special_offer")


def stage_special_offer_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offer-to-product links with the change time in the key, keeping each version."""
    return _staged(spark, source_dir, "special_offer_product")


def stage_currency_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily currency rates by rate id; re-published days stay separate rows."""
    return _staged(spark, source_dir, "currency_rate")


def stage_sales_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales people kept current by person id as their territory, quota and sales change."""
    return _staged(spark, source_dir, "sales_person")
