"""Record of successful staging runs, kept as a table next to staging.

Each successful load appends one row per table: the window's cutoff, the
run's stamp, the rows loaded and the high-water mark (the greatest change
time staged so far that is not after the run time).  A restart reads the
last row per table to resume where the previous success ended instead of
trusting a fixed look-back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from tidemark.sources.tables import TableStore

RUN_LOG_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("cutoff", TimestampNTZType(), True),
        StructField("run_time", TimestampNTZType(), False),
        StructField("rows", LongType(), False),
        StructField("high_water_mark", TimestampNTZType(), True),
        StructField("action", StringType(), False),
    ]
)


# Marks a backfill window, which never moves the point where scheduled runs resume.
BACKFILLED = "backfilled"


def record_run(store: TableStore, table: str, *, stg_name: str | None = None, cutoff, run_time, rows: int, high_water_mark, action: str) -> None:
    """Append one success; the mark stored is this batch's, the running maximum is taken on read."""
    row = [(table, cutoff, run_time, int(rows), high_water_mark, action)]
    store.append(store.spark.createDataFrame(row, RUN_LOG_SCHEMA), store.layout.run_log_table(stg_name or table))


def last_run(store: TableStore, table: str, *, stg_name: str | None = None) -> dict | None:
    """The latest successful scheduled run of ``table``, or None."""
    name = store.layout.run_log_table(stg_name or table)
    if not store.exists(name):
        return None
    row = (
        store.read(name)
        .where((F.col("table_name") == table) & (F.col("action") != BACKFILLED))
        .agg(
            F.max(F.struct("run_time", "cutoff", "rows", "action")).alias("r"),
            F.max("high_water_mark").alias("high_water_mark"),
        )
        .collect()[0]
    )
    if row["r"] is None:
        return None
    return {**row["r"].asDict(), "high_water_mark": row["high_water_mark"]}


def committed_windows(store: TableStore, table: str, *, stg_name: str | None = None) -> set[tuple[dt.datetime, dt.datetime]]:
    """The backfill windows (start, end) of ``table`` that are already staged."""
    name = store.layout.run_log_table(stg_name or table)
    if not store.exists(name):
        return set()
    rows = store.read(name).where((F.col("table_name") == table) & (F.col("action") == BACKFILLED))
    return {(r["cutoff"], r["run_time"]) for r in rows.select("cutoff", "run_time").distinct().collect()}


def resume_cutoff(store: TableStore, table: str, *, stg_name: str | None = None, use: str = "run_time") -> dt.datetime | None:
    """Where the next window starts: the last success's stamp or its high-water mark.

    While no run has met a dated row there is no mark, and the next window
    starts where the last one did.
    """
    last = last_run(store, table, stg_name=stg_name)
    if last is None:
        return None
    if use == "high_water_mark":
        return last["high_water_mark"] or last["cutoff"]
    return last["run_time"]
