"""Extraction: changed source rows into the raw layer.

One table: read the source, keep rows changed since the cutoff, add the
run's stamp and replace (or append to) the raw table.  No shuffle: the
filter is pushed into the scan and each partition is written as read.
The row count comes from an observation on the write itself, not from a
second pass.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Observation
from pyspark.sql import functions as F

from tidemark.functions.timecols import lookback_cutoff, parse_instant, time_literal
from tidemark.operators.filters import modified_between, modified_since
from tidemark.operators.projection import stamp_extraction
from tidemark.plans.report import RunReport, run_each
from tidemark.sources.tables import TableStore


@dataclass(frozen=True)
class ExtractResult:
    """One landed window: its rows and latest change time not after the run, observed on the write."""

    table: str
    raw_table: str
    cutoff: dt.datetime
    run_time: dt.datetime
    rows: int
    max_modified: dt.datetime | None = None
    bytes: int = -1


def effective_cutoff(run_time, cutoff=None, lag_days: int = 7) -> dt.datetime:
    """An explicit cutoff is used as given; otherwise midnight ``lag_days`` before the run."""
    if cutoff not in (None, ""):
        return parse_instant(cutoff)
    return lookback_cutoff(run_time, lag_days)


def extract_table(
    source,
    store: TableStore,
    table: str,
    *,
    run_time,
    cutoff=None,
    lag_days: int = 7,
    until_run_time: bool = False,
    modified_col: str = "ModifiedDate",
    mode: str = "overwrite",
    raw_table: str | None = None,
) -> ExtractResult:
    """Land one table's change window in raw; returns the rows landed.

    ``until_run_time`` also drops rows dated after the run time.
    ``mode`` is ``overwrite`` (raw holds the latest window only, with the
    source's current columns) or ``append``, where a run repeated with the same
    stamp replaces its own rows and no others.
    """
    run = parse_instant(run_time)
    start = effective_cutoff(run, cutoff, lag_days)
    df = source.read(table)
    window = modified_between(df, modified_col, start, run) if until_run_time else modified_since(df, modified_col, start)
    stamped = stamp_extraction(window, run)
    obs = Observation(f"extract_{table}_{uuid.uuid4().hex[:8]}")
    m = F.col(f"`{modified_col}`")
    latest = F.max(F.when(m <= time_literal(run, df.schema[modified_col].dataType), m))
    from tidemark.plans.stage import row_width

    size = F.coalesce(F.sum(row_width(stamped.schema)), F.lit(0))
    stamped = stamped.observe(obs, F.count(F.lit(1)).alias("rows"), latest.alias("max_modified"), size.alias("bytes"))
    name = raw_table or store.layout.raw_table(table)
    if mode == "overwrite":
        store.overwrite(stamped, name)
    elif mode == "append":
        store.append_run(stamped, name, run)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    seen = obs.get
    return ExtractResult(
        table, name, start, run, int(seen.get("rows", 0)), seen.get("max_modified"), int(seen.get("bytes") or 0)
    )


def extract_all(
    source,
    store: TableStore,
    tables,
    *,
    run_time,
    cutoff=None,
    lag_days: int = 7,
    max_workers: int = 8,
    **kwargs,
) -> RunReport:
    """Extract every table with one shared cutoff and stamp; failures are collected, not raised."""
    run = parse_instant(run_time)
    start = effective_cutoff(run, cutoff, lag_days)
    return run_each(
        tables,
        lambda t: extract_table(source, store, t, run_time=run, cutoff=start, **kwargs),
        max_workers=max_workers,
    )
