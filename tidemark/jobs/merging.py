"""Merge jobs: upsert semantics, guards, multi-table runs and run bookkeeping."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import time_literal
from tidemark.jobs.context import (
    BACKFILL_CUTOFF,
    FIRST_RUN_TIME,
    OVERLAP_CUTOFF,
    RUN_TIME,
    SOURCE_TABLES,
    JobContext,
    job_context,
)
from tidemark.jobs.staging import first_load, run_once, two_runs
from tidemark.operators.merge import AmbiguousMatchError, change_log
from tidemark.plans.extract import extract_all, extract_table
from tidemark.plans.report import RunReport
from tidemark.plans.runlog import resume_cutoff
from tidemark.plans.stage import prepare_batch, stage_landed, stage_table
from tidemark.plans.sync import sync
from tidemark.sources.files import FolderSource
from tidemark.sources.views import ByDatabaseName, SourceAsOf


def _upsert_over_raw_target(spark: SparkSession, source_dir: str, table: str, job: str) -> DataFrame:
    """Target: every row before 2024-10-01 (no deduplication); batch: latest per key since 2024-09-01."""
    ctx = job_context(spark, source_dir, job)
    first_load(ctx, table, dedupe=False)
    run_once(ctx, table, run_time=RUN_TIME, cutoff=OVERLAP_CUTOFF, dedupe=True)
    return ctx.store.read(ctx.staging(table))


def upsert_single_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers merged by customer id; a key repeated in staging takes the batch row once per copy."""
    return _upsert_over_raw_target(spark, source_dir, "sales_customer", "upsert_single_key")


def upsert_composite_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines merged where (order, line) match in both parts."""
    return _upsert_over_raw_target(spark, source_dir, "sales_order_detail", "upsert_composite_key")


def upsert_history_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cart items merged with the change time in the key: new versions add rows."""
    return _upsert_over_raw_target(spark, source_dir, "shopping_cart_item", "upsert_history_key")


def upsert_narrow_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person-to-card links merged by the person alone: a later card replaces every staged row of the person."""
    return _upsert_over_raw_target(spark, source_dir, "person_credit_card", "upsert_narrow_key")


def stage_first_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging created from a whole raw batch when none exists: no key check, no deduplication."""
    ctx = job_context(spark, source_dir, "stage_first_load")
    run_once(ctx, "sales_order_detail", run_time=RUN_TIME, cutoff="2024-12-01 00:00:00", dedupe=False)
    return ctx.store.read(ctx.staging("sales_order_detail"))


def skip_empty_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """An empty raw batch leaves the existing staging table exactly as it was."""
    ctx = job_context(spark, source_dir, "skip_empty_batch")
    first_load(ctx, "sales_order_header", dedupe=False)
    result = run_once(ctx, "sales_order_header", run_time=RUN_TIME, cutoff="2032-01-01 00:00:00", dedupe=False)
    if result.action != "skipped":
        raise RuntimeError("an empty batch must not touch staging")
    return ctx.store.read(ctx.staging("sales_order_header"))


def _two_runs_all(ctx: JobContext) -> RunReport:
    """Run 1 and run 2 of every table.

    Each run stages every table it could extract; the report of the last
    staging also names every failure of the steps before it.
    """
    tables = [t.source for t in ctx.pipeline.tables]
    past = SourceAsOf(ctx.source, FIRST_RUN_TIME, inclusive=False)
    failures = {}
    for source, cutoff, run_time in ((past, BACKFILL_CUTOFF, FIRST_RUN_TIME), (ctx.source, OVERLAP_CUTOFF, RUN_TIME)):
        landed = extract_all(source, ctx.store, tables, run_time=run_time, cutoff=cutoff)
        staged = stage_landed(ctx.store, ctx.pipeline, landed.results, dedupe=True, cutoff=cutoff, run_time=run_time)
        failures |= landed.failures | staged.failures
    return RunReport(staged.results, failures)


def stage_all_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every table staged by the two-run schedule; staged rows and rows of run 2 per staging table."""
    ctx = job_context(spark, source_dir, "stage_all_tables")
    _two_runs_all(ctx).raise_for_failures()
    stamp = time_literal(RUN_TIME)
    parts = [
        ctx.store.read(ctx.staging(t.source)).agg(
            F.count(F.lit(1)).alias("staged_rows"),
            F.count_if(F.col("extract_date") == stamp).alias("run2_rows"),
        ).select(F.lit(f"{t.stg_name}_stg").alias("staging_table"), "staged_rows", "run2_rows")
        for t in ctx.pipeline.tables
    ]
    return reduce(DataFrame.unionByName, parts)


def upsert_change_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows kept, updated, rewritten unchanged and inserted by run 2, per staging table."""
    ctx = job_context(spark, source_dir, "upsert_change_summary")
    report = _two_runs_all(ctx)
    report.raise_for_failures()
    rows = []
    for t in ctx.pipeline.tables:
        c = report.results[t.source].changes
        if c is None:  # empty batch: staging untouched, every row kept
            c = {"kept": ctx.store.read(ctx.staging(t.source)).count(), "updated": 0, "unchanged": 0, "inserted": 0}
        rows.append((f"{t.stg_name}_stg", c["kept"], c["updated"], c["unchanged"], c["inserted"]))
    return spark.createDataFrame(rows, "staging_table string, kept bigint, updated bigint, unchanged bigint, inserted bigint")


def sync_source_to_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two scheduled end-to-end runs (extract all, then stage all); raw and staged rows per table."""
    ctx = job_context(spark, source_dir, "sync_source_to_staging")
    past = SourceAsOf(ctx.source, FIRST_RUN_TIME, inclusive=False)
    sync(past, ctx.store, ctx.pipeline, run_time=FIRST_RUN_TIME, cutoff=BACKFILL_CUTOFF, dedupe=True)
    sync(ctx.source, ctx.store, ctx.pipeline, run_time=RUN_TIME, cutoff=OVERLAP_CUTOFF, dedupe=True)
    parts = [
        ctx.store.read(ctx.raw(t.source))
        .agg(F.count(F.lit(1)).alias("raw_rows"))
        .unionByName(ctx.store.read(ctx.staging(t.source)).agg(F.count(F.lit(1)).alias("staged_rows")), allowMissingColumns=True)
        .agg(F.sum("raw_rows").alias("raw_rows"), F.sum("staged_rows").alias("staged_rows"))
        .select(F.lit(t.source).alias("table_name"), "raw_rows", "staged_rows")
        for t in ctx.pipeline.tables
    ]
    return reduce(DataFrame.unionByName, parts)


def sync_full_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """All source tables, asked for by the database's own names: a full load, then the default daily run.

    Tables that are missing or fail don't stop the others; the run fails at its end and names them.
    """
    ctx = job_context(spark, source_dir, "sync_full_schema", tables=SOURCE_TABLES)
    names = ByDatabaseName(ctx.source, ctx.pipeline)
    tables = [t.source for t in ctx.pipeline.tables]
    source = ByDatabaseName(FolderSource(spark, source_dir, files={names.name(t): t for t in tables}), ctx.pipeline)
    first = "2025-01-01 00:00:00"
    failures = {}
    for visible, run_time, cutoff in ((SourceAsOf(source, first, inclusive=False), first, BACKFILL_CUTOFF), (source, RUN_TIME, None)):
        extracted, staged = sync(visible, ctx.store, ctx.pipeline, run_time=run_time, cutoff=cutoff, dedupe=True, raise_on_failure=False)
        failures |= {names.name(t): e for t, e in (extracted.failures | staged.failures).items()}
    RunReport(failures=failures).raise_for_failures()
    rows = [
        (names.name(t.source), f"{t.stg_name}_stg", extracted.results[t.source].rows,
         ctx.store.read(ctx.staging(t.source)).count() if ctx.store.exists(ctx.staging(t.source)) else 0)
        for t in ctx.pipeline.tables
    ]
    return spark.createDataFrame(rows, "source_table string, staging_table string, raw_rows bigint, staged_rows bigint")


def restart_after_outage(spark: SparkSession, source_dir: str) -> DataFrame:
    """A restart after a long stop resumes from the last successful run's stamp, not the look-back."""
    ctx = job_context(spark, source_dir, "restart_after_outage")
    first_load(ctx, "sales_order_header")
    cutoff = resume_cutoff(ctx.store, "sales_order_header", stg_name="sales_order_header")
    run_once(ctx, "sales_order_header", run_time=RUN_TIME, cutoff=cutoff)
    return ctx.store.read(ctx.staging("sales_order_header"))


def replay_window_idempotent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replaying run 2's window changes nothing but the stamp of the rows it rewrites."""
    ctx = job_context(spark, source_dir, "replay_window_idempotent")
    two_runs(ctx, "sales_order_header")
    run_once(ctx, "sales_order_header", run_time="2025-01-07 00:00:00", cutoff=OVERLAP_CUTOFF)
    return ctx.store.read(ctx.staging("sales_order_header"))


def route_environments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run 1 to dev and prod, run 2 to dev only; each environment's customer staging summarised."""
    dev = job_context(spark, source_dir, "route_environments", environment="dev")
    prod = dev.in_environment("prod")
    first_load(dev, "sales_customer")
    first_load(prod, "sales_customer")
    run_once(dev, "sales_customer", run_time=RUN_TIME, cutoff=OVERLAP_CUTOFF)
    parts = [
        c.store.read(c.staging("sales_customer")).agg(
            F.count(F.lit(1)).alias("staged_rows"), F.max("extract_date").alias("latest_extract_date")
        ).select(F.lit(c.layout.environment).alias("environment"), "staged_rows", "latest_extract_date")
        for c in (dev, prod)
    ]
    return parts[0].unionByName(parts[1])


def upsert_older_batch_wins(spark: SparkSession, source_dir: str) -> DataFrame:
    """An older batch loaded last still replaces matched rows whole, NULLs included."""
    ctx = job_context(spark, source_dir, "upsert_older_batch_wins")
    run_once(ctx, "sales_order_header", run_time="2024-12-01 00:00:00", cutoff="2024-06-01 00:00:00")
    older = SourceAsOf(ctx.source, "2024-07-01 00:00:00", inclusive=False)
    run_once(ctx, "sales_order_header", source=older, run_time=RUN_TIME, cutoff=BACKFILL_CUTOFF)
    return ctx.store.read(ctx.staging("sales_order_header"))


def upsert_ambiguous_match_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged keys that several batch rows would update; the merge is refused and staging kept."""
    ctx = job_context(spark, source_dir, "upsert_ambiguous_match_check")
    first_load(ctx, "sales_order_detail")
    extract_table(ctx.source, ctx.store, "sales_order_detail", run_time=RUN_TIME, cutoff=OVERLAP_CUTOFF)
    spec = ctx.pipeline.table("sales_order_detail")
    try:
        stage_table(ctx.store, ctx.pipeline, spec, dedupe=False, cutoff=OVERLAP_CUTOFF, run_time=RUN_TIME)
    except AmbiguousMatchError as refused:
        return refused.report
    target = ctx.store.read(ctx.staging("sales_order_detail"))
    return target.select(*spec.keys).limit(0).withColumn("batch_rows", F.lit(0).cast("bigint"))


def upsert_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each key of run 2's batch classified as insert, update or unchanged against staging."""
    ctx = job_context(spark, source_dir, "upsert_change_log")
    first_load(ctx, "sales_order_header")
    extract_table(ctx.source, ctx.store, "sales_order_header", run_time=RUN_TIME, cutoff=OVERLAP_CUTOFF)
    spec = ctx.pipeline.table("sales_order_header")
    batch = prepare_batch(ctx.store.read(ctx.raw("sales_order_header")), spec, ctx.pipeline, dedupe=True)
    staged = ctx.store.read(ctx.staging("sales_order_header"))
    return change_log(staged, batch, spec.keys, spec.staged_modified_col, spec.staging_columns)


def ingestion_run_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The loads recorded per table by two scheduled end-to-end runs: cutoff, stamp, rows, mark, action."""
    ctx = job_context(spark, source_dir, "ingestion_run_log")
    past = SourceAsOf(ctx.source, FIRST_RUN_TIME, inclusive=False)
    sync(past, ctx.store, ctx.pipeline, run_time=FIRST_RUN_TIME, cutoff=BACKFILL_CUTOFF, dedupe=True)
    sync(ctx.source, ctx.store, ctx.pipeline, run_time=RUN_TIME, cutoff=OVERLAP_CUTOFF, dedupe=True)
    logs = [
        ctx.store.read(ctx.layout.run_log_table(t.stg_name))
        for t in ctx.pipeline.tables
        if ctx.store.exists(ctx.layout.run_log_table(t.stg_name))
    ]
    return reduce(DataFrame.unionByName, logs)
