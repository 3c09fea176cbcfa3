"""A fresh, isolated deployment for one job run."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tidemark.functions.timecols import EARLIEST
from tidemark.mapping import sales_pipeline
from tidemark.sources.files import FolderSource
from tidemark.sources.tables import TableStore
from tidemark.spec import Layout, PipelineSpec
from tidemark.workspace import new_run_folder, new_token

# Instants used by the ready-made jobs.
RUN_TIME = "2025-01-06 13:45:00"
FIRST_RUN_TIME = "2024-10-01 00:00:00"
OVERLAP_CUTOFF = "2024-09-01 00:00:00"
BACKFILL_CUTOFF = EARLIEST

# The source tables that the multi-table jobs load and the reports cover.
SALES_TABLES = [
    "sales_order_header", "sales_order_detail", "sales_order_header_sales_reason", "shopping_cart_item", "sales_customer", "credit_card",
    "person_credit_card", "store", "sales_territory", "special_offer", "special_offer_product", "currency_rate",
]

# All tables that the source database has.
SOURCE_TABLES = [*SALES_TABLES, "sales_person", "sales_person_quota_history", "sales_territory_history", "sales_reason"]


@dataclass
class JobContext:
    spark: SparkSession
    source: FolderSource
    layout: Layout
    store: TableStore
    pipeline: PipelineSpec

    def in_environment(self, environment: str) -> "JobContext":
        layout = self.layout.for_environment(environment)
        return JobContext(self.spark, self.source, layout, TableStore(self.spark, layout), self.pipeline)

    def raw(self, table: str) -> str:
        return self.layout.raw_table(table)

    def staging(self, table: str) -> str:
        return self.layout.staging_table(self.pipeline.table(table).stg_name)


def job_context(spark: SparkSession, source_dir: str, job: str, *, environment: str = "dev", dedupe: bool = False, tables=SALES_TABLES) -> JobContext:
    """Source folder, sales mapping of the named tables, and a new owner and root."""
    source = FolderSource(spark, source_dir)
    pipeline = sales_pipeline(dedupe=dedupe).restrict(list(tables))
    layout = Layout(owner=f"{job}_{new_token()}", environment=environment, root=new_run_folder(spark, job))
    return JobContext(spark, source, layout, TableStore(spark, layout), pipeline)
