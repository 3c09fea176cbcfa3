"""Staging: raw batch → mapped, tagged rows → created or upserted staging table.

One table:

1. count the raw batch and find its greatest change time, reading only
   the change column; an empty batch changes nothing, and a missing
   staging table is not created;
2. map, rename and tag the rows, and keep the latest row per key when
   the table is configured to deduplicate;
3. create staging from the batch if it does not exist, otherwise check
   the schema and refuse ambiguous matches before writing, then upsert
   by the merge key into the key ranges that the batch touches, broadcasting
   the batch only when it has few enough rows and a measured byte bound under
   the limit;
4. record the run (cutoff, stamp, rows, high-water mark).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import uuid

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType, VariantType

from tidemark.functions.timecols import parse_instant, time_literal
from tidemark.operators.checks import require_valid_mapping
from tidemark.operators.dedupe import latest_order, latest_per_key
from tidemark.operators.merge import (
    INSERTED,
    KEPT,
    UNCHANGED,
    UPDATED,
    AmbiguousMatchError,
    ambiguous_matches,
    require_same_schema,
    upsert_with_actions,
)
from tidemark.operators.projection import tag_origin, to_staging
from tidemark.plans.gathered import GatheredLoads
from tidemark.plans.report import RunReport, run_each
from tidemark.plans.runlog import record_run
from tidemark.sources.ranges import fitting_ranges
from tidemark.sources.tables import TableStore
from tidemark.spec import ORIGIN_NAME_COLUMN, ORIGIN_SCHEMA_COLUMN, STAMP_COLUMN, PipelineSpec, TableSpec

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
DEFAULT_BROADCAST_ROWS = 4_000_000


@dataclass(frozen=True)
class BatchStats:
    rows: int
    bytes: int
    max_modified: dt.datetime | None


@dataclass(frozen=True)
class StageResult:
    """Outcome of one table's load.

    ``action`` is created, merged or skipped.  ``changes`` counts output
    rows by what happened to them: kept, updated, unchanged, inserted.
    """

    table: str
    staging_table: str
    action: str
    batch_rows: int
    changes: dict | None = None


def measure(raw: DataFrame, modified_col: str, run_time=None) -> BatchStats:
    """Rows and the greatest change time not after ``run_time``; reads only the change column."""
    m = F.col(f"`{modified_col}`")
    if run_time is not None:
        m = F.when(m <= time_literal(run_time, raw.schema[modified_col].dataType), m)
    head = raw.agg(F.count(F.lit(1)).alias("rows"), F.max(m).alias("max_modified")).collect()[0]
    return BatchStats(int(head["rows"]), -1, head["max_modified"])


def measure_with_bytes(raw: DataFrame, modified_col: str, run_time=None) -> BatchStats:
    """Rows, latest change not after ``run_time`` and a byte bound in one pass over all columns.

    Suits batches known to be modest, such as look-back windows; for
    batches that may be huge, ``measure`` reads only the change column.
    """
    m = F.col(f"`{modified_col}`")
    if run_time is not None:
        m = F.when(m <= time_literal(run_time, raw.schema[modified_col].dataType), m)
    row = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(m).alias("max_modified"),
        F.coalesce(F.sum(row_width(raw.schema)), F.lit(0)).alias("bytes"),
    ).collect()[0]
    return BatchStats(int(row["rows"]), int(row["bytes"]), row["max_modified"])


def row_width(schema) -> Column:
    """Bytes of a row of flat columns, bounded above: string and binary lengths plus 8, 16 for any other column."""
    width = F.lit(0)
    for f in schema.fields:
        col = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (StringType, BinaryType)):
            width = width + F.coalesce(F.octet_length(col), F.lit(0)) + F.lit(8)
        else:
            width = width + F.lit(16)
    return width.cast("long")


def byte_bound(raw: DataFrame, rows: int, rows_limit: int = DEFAULT_BROADCAST_ROWS) -> int:
    """An upper bound on the batch's bytes, or -1 when it has too many rows to broadcast anyway.

    Only batches of at most ``rows_limit`` rows are scanned for it.
    """
    if rows > rows_limit:
        return -1
    return int(raw.agg(F.coalesce(F.sum(row_width(raw.schema)), F.lit(0)).alias("b")).collect()[0]["b"])


def prepare_batch(raw: DataFrame, spec: TableSpec, pipeline: PipelineSpec, dedupe: bool | None = None) -> DataFrame:
    """Staging rows of a raw batch, one per key when deduplicating."""
    batch = to_staging(raw, spec, pipeline.source_name, pipeline.schema)
    if spec.dedupe if dedupe is None else dedupe:
        order = latest_order([*spec.staging_columns, STAMP_COLUMN], spec.staged_modified_col)
        # The labels are the same in all rows, so they are added again afterwards instead of being shuffled.
        batch = latest_per_key(batch.drop(ORIGIN_NAME_COLUMN, ORIGIN_SCHEMA_COLUMN), spec.keys, spec.staged_modified_col, order)
        batch = tag_origin(batch, pipeline.source_name, pipeline.schema)
    return batch


def stage_table(
    store: TableStore,
    pipeline: PipelineSpec,
    spec: TableSpec,
    *,
    raw: DataFrame | None = None,
    dedupe: bool | None = None,
    cutoff=None,
    run_time=None,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    keep_newer: bool = False,
    record: bool = True,
    landed: BatchStats | None = None,
    gathered: GatheredLoads | None = None,
) -> StageResult:
    """Create or upsert one staging table from its raw batch.

    ``landed`` passes the batch's row count, latest change time and byte
    bound when the extraction already observed them, saving passes over raw.
    ``gathered`` upserts into a series of loads that reach staging together.
    """
    name = store.layout.staging_table(spec.stg_name)
    if raw is None:
        raw = store.read(store.layout.raw_table(spec.source))
    require_valid_mapping(spec, raw.schema)
    run = parse_instant(run_time) if run_time is not None else None
    stats = landed if landed is not None else measure(raw, spec.modified_col, run)
    if stats.rows == 0:
        return _finish(store, spec, name, "skipped", stats, None, record, cutoff, run)
    dedupe = spec.dedupe if dedupe is None else dedupe
    batch = prepare_batch(raw, spec, pipeline, dedupe)
    if gathered is not None:
        return _finish(store, spec, name, "merged", stats, gathered.add(batch), record, cutoff, run)
    if not store.exists(name):
        obs = Observation(f"stage_{spec.source}_{uuid.uuid4().hex[:8]}")
        create_staging(store, name, spec, batch.observe(obs, F.count(F.lit(1)).alias(INSERTED)), raw, stats.rows)
        changes = {KEPT: 0, UPDATED: 0, UNCHANGED: 0, INSERTED: int(obs.get.get(INSERTED, 0))}
        action = "created"
    else:
        ranges = store.key_ranges(name)
        touched = ranges.touched(raw, spec.source_name_of(ranges.key)) if ranges else None
        read_from = store.location(name) if ranges is None else None
        target = store.read(name, touched)
        require_same_schema(target, batch)
        if not dedupe:
            report = ambiguous_matches(target, batch, spec.keys)
            sample = [tuple(r) for r in report.limit(5).collect()]
            if sample:
                raise AmbiguousMatchError(report, sample)
        order = latest_order([*spec.staging_columns, STAMP_COLUMN], spec.staged_modified_col) if keep_newer else None
        if store.supports_merge:
            store.merge(batch, name, spec.keys, order)
            return _finish(store, spec, name, "merged", stats, None, record, cutoff, run)
        small = _fits_broadcast(raw, stats, broadcast_bytes)
        merged = upsert_with_actions(
            target,
            batch if small else batch.hint("merge"),
            spec.keys,
            compare=spec.staging_columns,
            broadcast_batch=small,
            keep_newer=order,
        )
        obs = Observation(f"stage_{spec.source}_{uuid.uuid4().hex[:8]}")
        counted = merged.observe(
            obs, *[F.count_if(F.col("action") == F.lit(a)).alias(a) for a in (KEPT, UPDATED, UNCHANGED, INSERTED)]
        )
        untouched = sorted(store.staged_ranges(name) - set(touched)) if ranges else []
        if ranges:
            store.replace_ranges(counted.drop("action"), name, ranges, touched)
        else:
            store.replace_contents(counted.drop("action"), name, read_from)
        changes = {a: int(obs.get.get(a, 0)) for a in (KEPT, UPDATED, UNCHANGED, INSERTED)}
        if untouched:
            changes[KEPT] += store.read(name, untouched).count()
        action = "merged"
    return _finish(store, spec, name, action, stats, changes, record, cutoff, run)


def create_staging(store: TableStore, name: str, spec: TableSpec, batch: DataFrame, raw: DataFrame, rows: int) -> None:
    """The staging table's first version: bucketed if the layout asks for it, else split by key ranges."""
    buckets = store.layout.staging_buckets
    if buckets or store.supports_merge:
        store.create(batch, name, bucket_by=(buckets, list(spec.keys)) if buckets else None)
        return
    key = spec.source_name_of(spec.keys[0])
    ranges = fitting_ranges(raw, key, spec.keys[0], rows, store.layout.range_rows)
    store.create_in_ranges(batch, name, ranges, ranges.touched(raw, key))


def _fits_broadcast(raw: DataFrame, stats: BatchStats, limit: int) -> bool:
    """True when the batch's byte bound (observed, or measured now if small) is within ``limit``.

    Nested columns have no such bound, so a batch with any is never broadcast by force.
    """
    if any(isinstance(f.dataType, (ArrayType, MapType, StructType, VariantType)) for f in raw.schema.fields):
        return False
    size = stats.bytes if stats.bytes >= 0 else byte_bound(raw, stats.rows)
    return 0 <= size <= limit


def _finish(store, spec, name, action, stats, changes, record, cutoff, run) -> StageResult:
    if record and run is not None:
        record_run(
            store,
            spec.source,
            stg_name=spec.stg_name,
            cutoff=parse_instant(cutoff) if cutoff is not None else None,
            run_time=run,
            rows=stats.rows,
            high_water_mark=stats.max_modified,
            action=action,
        )
    return StageResult(spec.source, name, action, stats.rows, changes)


def stage_all(
    store: TableStore,
    pipeline: PipelineSpec,
    *,
    tables=None,
    max_workers: int = 8,
    **kwargs,
) -> RunReport:
    """Stage every table (or those named) independently; failures are collected."""
    names = [t.source for t in pipeline.tables] if tables is None else list(tables)
    return run_each(names, lambda n: stage_table(store, pipeline, pipeline.table(n), **kwargs), max_workers=max_workers)


def stage_landed(store: TableStore, pipeline: PipelineSpec, landed: dict, *, max_workers: int = 8, **kwargs) -> RunReport:
    """Stage the tables an extraction just landed, reusing the counts it observed."""

    def one(name: str) -> StageResult:
        got = landed[name]
        stats = BatchStats(got.rows, got.bytes, got.max_modified)
        return stage_table(store, pipeline, pipeline.table(name), landed=stats, **kwargs)

    return run_each(list(landed), one, max_workers=max_workers)
