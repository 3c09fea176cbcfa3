"""Replays of the schedule over recorded history: daily runs and chunked backfills.

Each step is a real staging load that sees the previous step's result, so
the outcome is what the schedule would have left behind.  A step sees only
the source rows changed by its run time.  Steps towards a new staging table are
gathered beside it, which spares writing the whole table in each of them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from tidemark.functions.timecols import EARLIEST, lookback_cutoff, parse_instant
from tidemark.operators.filters import modified_in_window, modified_since
from tidemark.operators.projection import stamp_extraction
from tidemark.plans.gathered import GatheredLoads
from tidemark.plans.runlog import BACKFILLED, committed_windows, record_run
from tidemark.plans.stage import measure, measure_with_bytes, stage_table
from tidemark.sources.tables import TableStore
from tidemark.sources.views import SourceAsOf
from tidemark.spec import PipelineSpec, TableSpec


def daily_runs(first_day: dt.date, last_day: dt.date, at: dt.time) -> list[dt.datetime]:
    days = (last_day - first_day).days
    return [dt.datetime.combine(first_day + dt.timedelta(days=i), at) for i in range(days + 1)]


def _gathered(source, store: TableStore, spec: TableSpec) -> GatheredLoads | None:
    """Where to gather the loads of a new staging table, or of one whose series was stopped; None if there is no need."""
    if store.supports_merge or store.layout.staging_buckets:
        return None
    loads = GatheredLoads(store, spec, source.read(spec.source).count())
    return loads if store.exists(loads.name) or not store.exists(store.layout.staging_table(spec.stg_name)) else None


def _stage_step(store: TableStore, pipeline: PipelineSpec, spec: TableSpec, batch, start, run, gathered: GatheredLoads | None):
    """One load of a series; returns the batch's measures."""
    landed = (measure_with_bytes if gathered is None else measure)(batch, spec.modified_col, run)
    stage_table(
        store, pipeline, spec, raw=batch, dedupe=True, cutoff=start, run_time=run, record=False, landed=landed, gathered=gathered
    )
    return landed


def replay_daily(
    source,
    store: TableStore,
    pipeline: PipelineSpec,
    table: str,
    run_times: Iterable[dt.datetime],
    *,
    lag_days: int = 7,
    failed: Iterable[dt.date] = (),
) -> None:
    """Daily look-back runs in order; the first creates staging from everything visible.

    Runs on ``failed`` dates change nothing.  Later runs keep the plain
    look-back, so changes older than it at restart time are missed.
    """
    spec = pipeline.table(table)
    down = set(failed)
    first = True
    gathered = _gathered(source, store, spec)
    for run in run_times:
        if run.date() in down:
            continue
        visible = SourceAsOf(source, run, inclusive=True, modified_col=spec.modified_col).read(table)
        start = EARLIEST if first else lookback_cutoff(run, lag_days)
        batch = stamp_extraction(modified_since(visible, spec.modified_col, start), run)
        _stage_step(store, pipeline, spec, batch, start, run, gathered)
        first = False
    if gathered:
        gathered.finish()


def month_windows(first: str, last: str) -> list[tuple[dt.datetime, dt.datetime]]:
    """Calendar months from ``first`` to ``last`` (``YYYY-MM``), as [start, end) pairs."""
    y, m = map(int, first.split("-"))
    y2, m2 = map(int, last.split("-"))
    out = []
    while (y, m) <= (y2, m2):
        start = dt.datetime(y, m, 1)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append((start, dt.datetime(y, m, 1)))
    return out


def chunked_backfill(
    source,
    store: TableStore,
    pipeline: PipelineSpec,
    table: str,
    windows: Iterable[tuple[dt.datetime, dt.datetime]],
) -> int:
    """Upsert consecutive change windows in order, each stamped with its end.

    Each committed window is recorded in the table's run log, apart from the
    scheduled runs, and a restart skips exactly the recorded windows.
    Returns the number of windows loaded by this call.
    """
    spec = pipeline.table(table)
    done = committed_windows(store, table, stg_name=spec.stg_name)
    gathered = _gathered(source, store, spec)
    loaded = 0
    for start, end in windows:
        start, end = parse_instant(start), parse_instant(end)
        if (start, end) in done:
            continue
        batch = stamp_extraction(modified_in_window(source.read(table), spec.modified_col, start, end), end)
        landed = _stage_step(store, pipeline, spec, batch, start, end, gathered)
        record_run(store, table, stg_name=spec.stg_name, cutoff=start, run_time=end, rows=landed.rows, high_water_mark=landed.max_modified, action=BACKFILLED)
        loaded += 1
    if gathered:
        gathered.finish()
    return loaded
