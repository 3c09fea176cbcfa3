"""Extraction jobs: change windows landed in the raw layer.

Raw holds every source column unchanged, then ``extract_date``, the run's
stamp.  Windows are inclusive at the cutoff, have no upper bound unless
stated, and never select rows without a change time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.context import RUN_TIME, job_context
from tidemark.jobs.staging import first_load
from tidemark.plans.extract import extract_all, extract_table
from tidemark.plans.runlog import resume_cutoff


def extract_window_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order headers changed since an explicit cutoff (2024-12-01), landed in raw."""
    ctx = job_context(spark, source_dir, "extract_window_raw")
    extract_table(ctx.source, ctx.store, "sales_order_header", run_time=RUN_TIME, cutoff="2024-12-01 00:00:00")
    return ctx.store.read(ctx.raw("sales_order_header"))


def extract_lookback_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily default: order lines changed since midnight seven days before the run."""
    ctx = job_context(spark, source_dir, "extract_lookback_raw")
    extract_table(ctx.source, ctx.store, "sales_order_detail", run_time=RUN_TIME, lag_days=7)
    return ctx.store.read(ctx.raw("sales_order_detail"))


def extract_until_now(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order headers changed between the cutoff and the run time; future-dated rows excluded."""
    ctx = job_context(spark, source_dir, "extract_until_now")
    extract_table(
        ctx.source, ctx.store, "sales_order_header", run_time=RUN_TIME, cutoff="2024-12-01 00:00:00", until_run_time=True
    )
    return ctx.store.read(ctx.raw("sales_order_header"))


def extract_all_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every mapped table extracted with one cutoff and one stamp; rows landed per table."""
    ctx = job_context(spark, source_dir, "extract_all_tables")
    tables = [t.source for t in ctx.pipeline.tables]
    report = extract_all(ctx.source, ctx.store, tables, run_time=RUN_TIME, cutoff="2024-12-01 00:00:00")
    report.raise_for_failures()
    rows = [(t, report.results[t].rows) for t in tables]
    return spark.createDataFrame(rows, "table_name string, rows_extracted bigint")


def backfill_full_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """A whole table extracted by passing an early explicit cutoff (2007-01-01)."""
    ctx = job_context(spark, source_dir, "backfill_full_extract")
    extract_table(ctx.source, ctx.store, "sales_order_detail", run_time=RUN_TIME, cutoff="2007-01-01 00:00:00")
    return ctx.store.read(ctx.raw("sales_order_detail"))


def extract_since_high_water_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resume from the greatest change time already staged, recorded by the previous run."""
    ctx = job_context(spark, source_dir, "extract_since_high_water_mark")
    first_load(ctx, "sales_customer")
    mark = resume_cutoff(ctx.store, "sales_customer", stg_name="customer", use="high_water_mark")
    extract_table(ctx.source, ctx.store, "sales_customer", run_time=RUN_TIME, cutoff=mark)
    return ctx.store.read(ctx.raw("sales_customer"))


def scan_raw_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """A raw table read back by its qualified layer and environment name."""
    ctx = job_context(spark, source_dir, "scan_raw_table")
    extract_table(ctx.source, ctx.store, "store", run_time=RUN_TIME, cutoff="2007-01-01 00:00:00")
    return spark.table(ctx.layout.raw_table("store"))


def sink_overwrite_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two extractions into one raw table: the second window replaces the first."""
    ctx = job_context(spark, source_dir, "sink_overwrite_raw")
    extract_table(ctx.source, ctx.store, "sales_customer", run_time="2024-10-01 00:00:00", cutoff="2024-06-01 00:00:00")
    extract_table(ctx.source, ctx.store, "sales_customer", run_time=RUN_TIME, cutoff="2024-12-30 00:00:00")
    return ctx.store.read(ctx.raw("sales_customer"))


def sink_append_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two extraction windows appended to one table, every row of each kept."""
    ctx = job_context(spark, source_dir, "sink_append_raw")
    kwargs = {"mode": "append"}
    extract_table(ctx.source, ctx.store, "credit_card", run_time="2024-12-01 00:00:00", cutoff="2024-11-01 00:00:00", **kwargs)
    extract_table(ctx.source, ctx.store, "credit_card", run_time=RUN_TIME, cutoff="2024-12-01 00:00:00", **kwargs)
    return ctx.store.read(ctx.raw("credit_card"))


def count_batch_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each table's daily raw batch (7-day look-back), the count that gates staging."""
    ctx = job_context(spark, source_dir, "count_batch_rows")
    tables = [t.source for t in ctx.pipeline.tables]
    extract_all(ctx.source, ctx.store, tables, run_time=RUN_TIME, lag_days=7).raise_for_failures()
    counts = [
        ctx.store.read(ctx.raw(t)).agg(F.count(F.lit(1)).alias("batch_rows")).select(
            F.lit(t).alias("table_name"), "batch_rows"
        )
        for t in tables
    ]
    return reduce(DataFrame.unionByName, counts).withColumn("is_empty", F.col("batch_rows") == 0)
