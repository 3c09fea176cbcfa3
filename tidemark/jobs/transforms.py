"""Single-operator jobs: filters, projections, stamps, deduplication and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.keys import all_not_null
from tidemark.functions.timecols import parse_instant
from tidemark.jobs.context import BACKFILL_CUTOFF, RUN_TIME, SALES_TABLES, job_context
from tidemark.jobs.staging import run_once
from tidemark.mapping import sales_pipeline
from tidemark.operators import dedupe, projection
from tidemark.operators.checks import mapping_problems, split_null_keys
from tidemark.operators.filters import modified_after, modified_lookback, modified_since, undated
from tidemark.sources.files import FolderSource
from tidemark.sources.views import TransformedSource

_SALES = sales_pipeline()


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return FolderSource(spark, source_dir).read(table)


def filter_modified_since(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order headers changed at or after 2024-12-30 06:00, the cutoff used as given."""
    return modified_since(_read(spark, source_dir, "sales_order_header"), "ModifiedDate", "2024-12-30 06:00:00")


def filter_lookback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores changed since midnight 30 days before the run."""
    return modified_lookback(_read(spark, source_dir, "store"), "ModifiedDate", RUN_TIME, 30)


def project_allowlist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines reduced to the mapped columns in mapping order."""
    return projection.select_mapped(_read(spark, source_dir, "sales_order_detail"), _SALES.table("sales_order_detail"))


def project_rename(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales territories under their staging column names."""
    return projection.rename_mapped(_read(spark, source_dir, "sales_territory"), _SALES.table("sales_territory"))


def stamp_extract_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currency rates with the run's extraction stamp on every row."""
    return projection.stamp_extraction(_read(spark, source_dir, "currency_rate"), RUN_TIME)


def tag_origin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Special offers renamed and tagged with the source database and schema."""
    renamed = projection.rename_mapped(_read(spark, source_dir, "special_offer"), _SALES.table("special_offer"))
    return projection.tag_origin(renamed, _SALES.source_name, _SALES.schema)


def dedupe_latest_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines, one per (order, line): the most recently changed row."""
    spec = _SALES.table("sales_order_detail")
    renamed = projection.rename_mapped(_read(spark, source_dir, "sales_order_detail"), spec)
    return dedupe.latest_per_key(renamed, spec.keys, spec.staged_modified_col)


def drop_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-to-reason links with whole-row repeats collapsed to one copy."""
    return dedupe.drop_exact_duplicates(_read(spark, source_dir, "sales_order_header_sales_reason"))


def null_key_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cart items whose merge key has a NULL part, set aside in a side table; the rest are staged."""
    ctx = job_context(spark, source_dir, "null_key_quarantine")
    spec = ctx.pipeline.table("shopping_cart_item")
    renamed = projection.rename_mapped(ctx.source.read("shopping_cart_item"), spec)
    _, quarantined = split_null_keys(renamed, spec.keys)
    side = f"{ctx.layout.namespace('stg')}.{spec.stg_name}_quarantine"
    ctx.store.create(quarantined, side)
    complete = TransformedSource(ctx.source, lambda _t, df: df.where(all_not_null(spec.source_keys())))
    run_once(ctx, "shopping_cart_item", source=complete, run_time=RUN_TIME, cutoff=BACKFILL_CUTOFF)
    return ctx.store.read(side)


def null_modified_date_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with no change time, which no extraction window can select."""
    return undated(_read(spark, source_dir, "sales_order_detail"), "ModifiedDate")


def future_dated_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order headers dated after the run time, with the whole days ahead of the run date."""
    df = modified_after(_read(spark, source_dir, "sales_order_header"), "ModifiedDate", RUN_TIME)
    run_date = F.lit(parse_instant(RUN_TIME).date())
    return df.withColumn("days_ahead", F.datediff(F.to_date("ModifiedDate"), run_date).cast("int"))


def mapping_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Problems of the sales mapping against each source table's schema, found before any read."""
    source = FolderSource(spark, source_dir)
    rows = []
    for spec in (_SALES.table(t) for t in SALES_TABLES):
        for problem, column in mapping_problems(spec, source.read(spec.source).schema):
            rows.append((spec.source, problem, column))
    return spark.createDataFrame(rows, "table_name string, problem string, column_name string")

