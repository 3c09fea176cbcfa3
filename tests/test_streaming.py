"""Streaming ingestion on small files landed by the test."""

import datetime as dt

import pytest

from tidemark.sources.files import FolderSource
from tidemark.sources.tables import TableStore
from tidemark.spec import Layout, PipelineSpec, TableSpec
from tidemark.streaming.extract import start_raw_stream
from tidemark.streaming.upsert import start_staging_stream
from tidemark.workspace import new_run_folder, new_token

SPEC = TableSpec("items", "items", (("K", "k"), ("V", "v"), ("ModifiedDate", "modified_date")), ("k",))
PIPE = PipelineSpec("sales", (SPEC,))
SCHEMA = "K int, V string, ModifiedDate timestamp_ntz"
D1, D2, D3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)


@pytest.fixture
def store(spark):
    return TableStore(spark, Layout(owner=f"s{new_token()}", environment="dev", root=new_run_folder(spark, "stream")))


def land(spark, folder, rows, part):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/items.parquet")


def test_late_older_version_does_not_undo_a_newer_one(spark, store, tmp_path):
    landing = str(tmp_path)
    land(spark, landing, [(1, "new", D2), (2, "b", D1), (2, "b", D1), (3, None, None)], 0)
    land(spark, landing, [(1, "old", D1), (2, "b2", D3), (4, "d", D1)], 1)
    stream = FolderSource(spark, landing).stream("items", max_files_per_trigger=1)
    start_staging_stream(stream, store, PIPE, "items", checkpoint=f"{store.layout.root}/ck").awaitTermination()
    staged = {r["k"]: (r["v"], r["modified_date"]) for r in store.read(store.layout.staging_table("items")).collect()}
    assert staged == {1: ("new", D2), 2: ("b2", D3), 4: ("d", D1)}


def test_replayed_rows_leave_staging_unchanged(spark, store, tmp_path):
    landing = str(tmp_path)
    land(spark, landing, [(1, "a", D1), (2, "b", D2)], 0)
    land(spark, landing, [(1, "a", D1), (2, "b", D2)], 1)
    stream = FolderSource(spark, landing).stream("items", max_files_per_trigger=1)
    start_staging_stream(stream, store, PIPE, "items", checkpoint=f"{store.layout.root}/ck").awaitTermination()
    rows = store.read(store.layout.staging_table("items")).collect()
    assert sorted((r["k"], r["v"]) for r in rows) == [(1, "a"), (2, "b")]


def test_raw_stream_restarted_from_its_checkpoint_lands_each_row_once(spark, store, tmp_path):
    landing = str(tmp_path)
    for i in range(4):
        land(spark, landing, [(10 * i + j, f"r{i}", D2 if j else None) for j in range(3)], i)
    checkpoint = f"{store.layout.root}/ck"

    def run():
        stream = FolderSource(spark, landing).stream("items", max_files_per_trigger=1)
        return start_raw_stream(stream, store, "items", cutoff="2024-01-01 00:00:00", checkpoint=checkpoint)

    run().awaitTermination()
    land(spark, landing, [(99, "late", D3)], 9)
    run().awaitTermination()
    spark.catalog.refreshTable(store.layout.raw_table("items"))
    got = sorted(r["K"] for r in store.read(store.layout.raw_table("items")).collect())
    assert got == sorted([10 * i + j for i in range(4) for j in (1, 2)] + [99])
