"""Staging tables rebuilt from an archive of extraction windows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.functions.keys import all_not_null
from tidemark.operators.dedupe import latest_order, latest_per_key
from tidemark.operators.projection import to_staging
from tidemark.plans.stage import create_staging
from tidemark.sources.tables import TableStore
from tidemark.spec import STAMP_COLUMN, PipelineSpec, TableSpec

_RUN = "__run"


def rebuild_staging(store: TableStore, pipeline: PipelineSpec, spec: TableSpec, archive: str) -> str:
    """Create a lost staging table from the archived windows; returns its name.

    The result is what upserting the windows one by one in the order of their
    stamps would leave: each key's latest row of the last run that held it.
    Finding that row takes a single aggregate over the archive, however many
    runs it holds.  Keys with a NULL part never match, so every run keeps its own.
    """
    raw = store.read(archive)
    rows = to_staging(raw, spec, pipeline.source_name, pipeline.schema)
    rows = rows.withColumn(_RUN, F.when(~all_not_null(spec.keys), F.col(STAMP_COLUMN)))
    order = [STAMP_COLUMN, *latest_order(spec.staging_columns, spec.staged_modified_col)]
    latest = latest_per_key(rows, [*spec.keys, _RUN], spec.staged_modified_col, order).drop(_RUN)
    name = store.layout.staging_table(spec.stg_name)
    create_staging(store, name, spec, latest, raw, raw.count())
    return name
