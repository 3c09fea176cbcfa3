"""Appends that can be repeated, staging rebuilt from them, and columns added to staged tables."""

import datetime as dt
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tidemark.functions.timecols import EARLIEST
from tidemark.plans.archive import rebuild_staging
from tidemark.plans.extract import extract_table
from tidemark.plans.migrate import add_mapped_columns
from tidemark.plans.stage import stage_table
from tidemark.sources.tables import TableStore
from tidemark.spec import Layout, PipelineSpec, TableSpec
from tidemark.workspace import new_run_folder, new_token

SPEC = TableSpec("items", "items", (("K", "k"), ("V", "v"), ("ModifiedDate", "modified_date")), ("k",), dedupe=True)
PIPE = PipelineSpec("sales", (SPEC,))


@pytest.fixture
def store(spark):
    return TableStore(spark, Layout(owner=f"a{new_token()}", environment="dev", root=new_run_folder(spark, "archive"), range_rows=10))


class Rows:
    def __init__(self, spark, rows, columns="K int, V string, ModifiedDate timestamp_ntz"):
        self.table = spark.createDataFrame(rows, columns)

    def read(self, _table):
        return self.table


def test_a_repeated_append_replaces_its_own_rows_only(spark, store):
    archive = store.layout.raw_table("items_archive")

    def add(rows, run_time):
        extract_table(Rows(spark, rows), store, "items", run_time=run_time, cutoff=EARLIEST, mode="append", raw_table=archive)

    early = dt.datetime(1, 1, 1)
    add([(1, "a", early), (1, "a", early)], "2024-01-01")
    add([(2, "part", early)], "2024-01-02")
    broken = Rows(spark, [(2, "b", early), (3, "b", early)])
    broken.table = broken.table.withColumn("V", F.when(F.col("K") == 3, F.raise_error(F.lit("connection lost"))).otherwise(F.col("V")))
    with pytest.raises(Exception, match="connection lost"):
        extract_table(broken, store, "items", run_time="2024-01-02", cutoff=EARLIEST, mode="append", raw_table=archive)
    assert store.read(archive).count() == 3
    add([(2, "b", early), (3, "b", early)], "2024-01-02")
    assert sorted(tuple(r)[:2] for r in store.read(archive).collect()) == [(1, "a"), (1, "a"), (2, "b"), (3, "b")]
    with pytest.raises(RuntimeError, match="do not match"):
        extract_table(Rows(spark, [(1, early)], "K int, ModifiedDate timestamp_ntz"), store, "items", run_time="2024-01-03", cutoff=EARLIEST, mode="append", raw_table=archive)


def test_rebuilt_staging_equals_the_upserts_it_replaces(spark, store):
    draw = random.Random(1)
    archive = store.layout.raw_table("items_archive")
    for run in range(1, 5):
        rows = [(None if draw.random() < 0.1 else draw.randrange(40), f"{run}-{i % 3}", dt.datetime(2023, draw.randint(1, 12), 1)) for i in range(30)]
        extract_table(Rows(spark, rows), store, "items", run_time=f"2024-01-0{run}", cutoff=EARLIEST, mode="append", raw_table=archive)
        extract_table(Rows(spark, rows), store, "items", run_time=f"2024-01-0{run}", cutoff=EARLIEST)
        stage_table(store, PIPE, SPEC, run_time=f"2024-01-0{run}")
    lost = TableStore(spark, store.layout.for_environment("other"))
    lost.ensure_namespace("raw")
    copied = lost.layout.raw_table("items_archive")
    lost.create(store.read(archive), copied)
    rebuilt = lost.read(rebuild_staging(lost, PIPE, SPEC, copied))
    expected = store.read(store.layout.staging_table("items"))
    assert sorted(map(repr, rebuilt.collect())) == sorted(map(repr, expected.collect()))


def test_an_added_column_is_null_until_its_row_is_loaded_again(spark, store):
    columns = "K int, V string, W int, ModifiedDate timestamp_ntz"
    old = [(k, "old", k * 10, dt.datetime(2024, 1, 1)) for k in range(30)]
    extract_table(Rows(spark, old, columns), store, "items", run_time="2024-01-02", cutoff=EARLIEST)
    stage_table(store, PIPE, SPEC, run_time="2024-01-02")
    grown = replace(SPEC, columns=(*SPEC.columns, ("W", "w")))
    later = Rows(spark, [row for row in old if row[0] % 5], columns)
    assert add_mapped_columns(store, grown, later.table.schema) == ["w"]
    assert add_mapped_columns(store, grown, later.table.schema) == []
    extract_table(later, store, "items", run_time="2024-01-03", cutoff=EARLIEST)
    stage_table(store, PIPE, grown, run_time="2024-01-03")
    got = {r.k: (r.w, r.extract_date.day) for r in store.read(store.layout.staging_table("items")).collect()}
    assert got == {k: (k * 10, 3) if k % 5 else (None, 2) for k in range(30)}
