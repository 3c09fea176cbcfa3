"""Loads and reports that must not lose rows, windows or tables."""

import datetime as dt

import pytest

from tidemark.jobs.extraction import extract_all_tables
from tidemark.jobs.context import job_context
from tidemark.jobs.quality import column_profile
from tidemark.operators.profiling import volume_anomalies
from tidemark.plans.replay import chunked_backfill, month_windows
from tidemark.plans.runlog import resume_cutoff
from tidemark.plans.stage import stage_table
from tidemark.plans.extract import extract_table

TABLE = "sales_order_header_sales_reason"
SCHEMA = "SalesOrderID long, SalesReasonID long, ModifiedDate timestamp_ntz"


@pytest.fixture
def folder(spark, tmp_path):
    rows = [(i, 1, dt.datetime(2024, month, 5)) for i, month in enumerate(range(1, 7))] + [(99, 1, dt.datetime(1, 1, 1))]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/{TABLE}.parquet")
    return str(tmp_path)


def test_backfill_after_a_scheduled_run_loads_every_window_and_resumes(spark, folder):
    ctx = job_context(spark, folder, "late_backfill", tables=[TABLE])
    spec = ctx.pipeline.table(TABLE)
    extract_table(ctx.source, ctx.store, TABLE, run_time="2024-07-01 00:00:00", cutoff="2024-06-01 00:00:00")
    stage_table(ctx.store, ctx.pipeline, spec, cutoff="2024-06-01 00:00:00", run_time="2024-07-01 00:00:00")
    assert chunked_backfill(ctx.source, ctx.store, ctx.pipeline, TABLE, month_windows("2024-01", "2024-02")) == 2
    assert chunked_backfill(ctx.source, ctx.store, ctx.pipeline, TABLE, month_windows("2024-01", "2024-05")) == 3
    assert ctx.store.read(ctx.staging(TABLE)).count() == 6
    assert resume_cutoff(ctx.store, TABLE, stg_name=spec.stg_name) == dt.datetime(2024, 7, 1)


def test_restart_after_an_empty_first_run_starts_at_its_cutoff(spark, folder):
    ctx = job_context(spark, folder, "empty_first", tables=[TABLE])
    spec = ctx.pipeline.table(TABLE)
    extract_table(ctx.source, ctx.store, TABLE, run_time="2025-01-01 00:00:00", cutoff="2024-12-01 00:00:00")
    assert stage_table(ctx.store, ctx.pipeline, spec, cutoff="2024-12-01 00:00:00", run_time="2025-01-01 00:00:00").action == "skipped"
    assert resume_cutoff(ctx.store, TABLE, stg_name=spec.stg_name, use="high_water_mark") == dt.datetime(2024, 12, 1)
    assert resume_cutoff(ctx.store, TABLE, stg_name=spec.stg_name) == dt.datetime(2025, 1, 1)


def test_a_missing_day_is_flagged_and_no_flag_is_null(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(90)]
    rows = [("t", day, 100 + i % 7, 100) for i, day in enumerate(days) if i != 40]
    quiet = [("q", days[0], 5, 5), ("q", days[80], 5, 5)]
    found = volume_anomalies(spark.createDataFrame(rows + quiet, "table_name string, change_date date, rows long, changed_keys long"), days[-1]).collect()
    assert all(r["is_anomaly"] is not None for r in found)
    assert [r["change_date"] for r in found if r["table_name"] == "t" and r["is_anomaly"]] == [days[40]]


def test_a_table_that_stops_is_flagged_within_days_and_future_rows_are_not_judged(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(80)]
    few = [("few", day, 1 + i % 9, 1) for i, day in enumerate(days[:60])]
    weekly = [("weekly", day, 50, 1) for day in days[:60:7]]
    future = [("few", dt.date(2031, 3, 5), 1, 1)]
    found = volume_anomalies(spark.createDataFrame(few + weekly + future, "table_name string, change_date date, rows long, keys long"), days[-1]).collect()
    assert max(r["change_date"] for r in found) == days[-1]
    flagged = {name: [r["change_date"] for r in found if r["table_name"] == name and r["is_anomaly"]] for name in ("few", "weekly")}
    assert flagged["few"][0] <= days[62] and flagged["few"][-1] == days[-1] and len(flagged["few"]) >= 18
    assert not [day for day in flagged["weekly"] if day < days[60]]
