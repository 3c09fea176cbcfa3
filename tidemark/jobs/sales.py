"""Sales reports over the staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.context import BACKFILL_CUTOFF, RUN_TIME, job_context
from tidemark.operators.order_lines import order_line_mart as joined_order_lines
from tidemark.operators.periods import period_totals
from tidemark.plans.sync import sync


def _staged(spark: SparkSession, source_dir: str, job: str, tables: list[str]) -> list[DataFrame]:
    """The named tables after one full load, each with the latest row per key."""
    ctx = job_context(spark, source_dir, job, tables=tables)
    sync(ctx.source, ctx.store, ctx.pipeline, run_time=RUN_TIME, cutoff=BACKFILL_CUTOFF, dedupe=True)
    return [ctx.store.read(ctx.staging(t)) for t in tables]


def order_line_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged order line once, with its order, customer's store, territory and offer, for sales analysis."""
    tables = ["sales_order_detail", "sales_order_header", "sales_customer", "store", "sales_territory", "special_offer"]
    return joined_order_lines(*_staged(spark, source_dir, "order_line_mart", tables))


def sales_quota_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sales person's quotas beside the orders and sales of the time until the next quota."""
    quotas, orders = _staged(spark, source_dir, "sales_quota_attainment", ["sales_person_quota_history", "sales_order_header"])
    orders = orders.select(F.col("sales_person_id").alias("business_entity_id"), "order_date", "sub_total")
    sold = period_totals(orders, quotas, "business_entity_id", "order_date", "quota_date", "sub_total")
    sales = F.col("total").cast("decimal(29,4)")
    return quotas.join(sold, ["business_entity_id", "quota_date"]).select(
        "business_entity_id", "quota_date", "sales_quota", F.col("events").alias("orders"), sales.alias("sales"),
        F.when(F.col("sales_quota") != 0, sales.cast("double") / F.col("sales_quota").cast("double")).alias("attainment"))
