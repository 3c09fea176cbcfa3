"""Staging tables split by key ranges: loads rewrite only what they touch, with unchanged results."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.merge import upsert
from tidemark.plans.stage import prepare_batch, stage_table
from tidemark.sources.ranges import KeyRanges
from tidemark.sources.tables import OverlappingLoadError, TableStore
from tidemark.spec import Layout, PipelineSpec, TableSpec
from tidemark.workspace import new_run_folder, new_token

SPEC = TableSpec("items", "items", (("K", "k"), ("V", "v"), ("ModifiedDate", "modified_date")), ("k",), dedupe=True)
PIPE = PipelineSpec("sales", (SPEC,))


@pytest.fixture
def store(spark):
    return TableStore(spark, Layout(owner=f"r{new_token()}", environment="dev", root=new_run_folder(spark, "ranges"), range_rows=100))


def raw(spark, keys, value):
    rows = [(k, value, dt.datetime(2024, 1, 1)) for k in keys]
    return spark.createDataFrame(rows, "K long, V string, ModifiedDate timestamp_ntz").withColumn("extract_date", F.lit("2024-01-01 00:00:00").cast("timestamp"))


def staged(store):
    return sorted(((r.k is not None, r.k, r.v) for r in store.read(store.layout.staging_table("items")).collect()), key=repr)


def test_untouched_ranges_keep_their_files(spark, store):
    name = store.layout.staging_table("items")
    stage_table(store, PIPE, SPEC, raw=raw(spark, range(1000), "old"), run_time="2024-01-01")
    before = {r: store.range_location(name, r) for r in store.staged_ranges(name)}
    assert set(before) == set(range(10))
    files = {f for f in spark.table(name).inputFiles()}
    result = stage_table(store, PIPE, SPEC, raw=raw(spark, [*range(850, 860), 1050, 1051], "new"), run_time="2024-01-02")
    assert result.changes == {"kept": 990, "updated": 10, "unchanged": 0, "inserted": 2}
    after = {r: store.range_location(name, r) for r in store.staged_ranges(name)}
    assert {r for r in after if after[r] != before.get(r)} == {8, 10}
    assert len(files & set(spark.table(name).inputFiles())) == sum("key_range=8" not in f for f in files)
    assert store.read(name).columns == ["k", "v", "modified_date", "extract_date", "source_name", "source_departament"]
    assert store.read(name).where("v = 'new'").count() == 12 and store.read(name).count() == 1002


def test_loads_give_the_rows_of_a_whole_table_upsert(spark, store):
    draw = random.Random(6)
    whole = None
    for load in range(4):
        keys = [None if draw.random() < 0.02 else draw.randrange(-400, 900) for _ in range(250)]
        batch = raw(spark, keys, f"load {load}")
        stage_table(store, PIPE, SPEC, raw=batch, run_time="2024-01-01")
        prepared = prepare_batch(batch, SPEC, PIPE)
        rows = prepared if whole is None else upsert(whole, prepared, ["k"])
        whole = spark.createDataFrame(rows.collect(), prepared.schema)
        assert staged(store) == sorted(((r.k is not None, r.k, r.v) for r in whole.collect()), key=repr)


def test_a_load_that_another_one_overtook_is_refused(spark, store):
    name = store.layout.staging_table("items")
    stage_table(store, PIPE, SPEC, raw=raw(spark, range(300), "old"), run_time="2024-01-01")
    ranges = store.key_ranges(name)
    rows = store.read(name, [0])
    stage_table(store, PIPE, SPEC, raw=raw(spark, [5], "new"), run_time="2024-01-02")
    with pytest.raises(OverlappingLoadError):
        store.replace_ranges(rows, name, ranges, [0])
    assert store.read(name).where("v = 'new'").count() == 1


def test_keys_below_zero_and_null_keys_have_ranges(spark):
    rows = spark.createDataFrame([(-101,), (-1,), (0,), (99,), (100,), (None,)], "k long")
    assert KeyRanges("k", 100).touched(rows, "k") == [-2, -1, 0, 1]


def test_dealing_rows_into_ranges_does_not_shuffle_them(spark, store):
    rows = spark.range(0, 1000, 1, 4).selectExpr("id AS k", "'x' AS v")
    name = store.layout.staging_table("items")
    spark.sparkContext.setJobGroup(name, "write")
    try:
        store.create_in_ranges(rows, name, KeyRanges("k", 100), list(range(10)))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup(name) for stage in tracker.getJobInfo(job).stageIds]
    assert len(stages) == 1
    assert store.read(name).count() == 1000 and store.read(name, [3]).count() == 100


def test_tables_are_packed_tightly(spark, store):
    name = store.layout.staging_table("items")
    store.overwrite(raw(spark, range(300), "old"), store.layout.raw_table("items"))
    stage_table(store, PIPE, SPEC, run_time="2024-01-01")
    stage_table(store, PIPE, SPEC, raw=raw(spark, [5], "new"), run_time="2024-01-02")
    files = spark.table(name).inputFiles() + spark.table(store.layout.raw_table("items")).inputFiles()
    assert files and all(".zstd." in f for f in files)


def test_labels_are_not_shuffled_with_the_batch(spark):
    batch = prepare_batch(raw(spark, [1, 1, 2], "new"), SPEC, PIPE)
    above, below = batch._jdf.queryExecution().optimizedPlan().toString().split("Aggregate", 1)
    assert PIPE.source_name in above and PIPE.source_name not in below
    assert [(r.k, r.source_name, r.source_departament) for r in batch.orderBy("k").collect()] == [(k, PIPE.source_name, PIPE.schema) for k in (1, 2)]
