"""Loads gathered beside staging: what each one did to the rows before it, and at what cost."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.merge import upsert_with_actions
from tidemark.plans.gathered import GatheredLoads
from tidemark.plans.stage import prepare_batch
from tidemark.sources.tables import TableStore
from tidemark.spec import Layout, PipelineSpec, TableSpec
from tidemark.workspace import new_run_folder, new_token

SPEC = TableSpec("items", "items", (("K", "k"), ("V", "v"), ("ModifiedDate", "modified_date")), ("k",), dedupe=True)
PIPE = PipelineSpec("sales", (SPEC,))


@pytest.fixture
def store(spark):
    return TableStore(spark, Layout(owner=f"g{new_token()}", environment="dev", root=new_run_folder(spark, "gathered")))


def batch(spark, rows):
    raw = spark.createDataFrame([(k, v, dt.datetime(2024, 1, 1)) for k, v in rows], "K long, V string, ModifiedDate timestamp_ntz")
    return prepare_batch(raw.withColumn("extract_date", F.lit("2024-01-01 00:00:00").cast("timestamp")), SPEC, PIPE)


def test_changes_are_those_of_an_upsert_into_all_rows(spark, store):
    draw, whole = random.Random(4), None
    loads = GatheredLoads(store, SPEC, 200)
    for load in range(4):
        new = batch(spark, [(None if draw.random() < 0.05 else draw.randrange(90), draw.choice("ab")) for _ in range(50)])
        if load == 2:  # a series that was stopped goes on
            loads = GatheredLoads(store, SPEC, 200)
        got = loads.add(new)
        if whole is None:
            assert got == {"kept": 0, "updated": 0, "unchanged": 0, "inserted": new.count()}
            merged = new
        else:
            merged = upsert_with_actions(whole, new, ["k"], compare=SPEC.staging_columns)
            counts = {r["action"]: r["count"] for r in merged.groupBy("action").count().collect()}
            assert got == {a: counts.get(a, 0) for a in got}
            merged = merged.drop("action")
        whole = spark.createDataFrame(merged.collect(), new.schema)


def test_a_load_is_compared_with_the_rows_of_its_own_keys_only(spark, store, monkeypatch):
    targets = []

    def seen(target, *args, **kwargs):
        targets.append(target)
        return upsert_with_actions(target, *args, **kwargs)

    monkeypatch.setattr("tidemark.plans.gathered.upsert_with_actions", seen)
    loads = GatheredLoads(store, SPEC, 1000)
    loads.add(batch(spark, [(k, "old") for k in range(1000)]))
    assert loads.add(batch(spark, [(5, "new"), (6, "old"), (2000, "new")])) == {"kept": 998, "updated": 1, "unchanged": 1, "inserted": 1}
    assert sorted(r.k for r in targets[-1].collect()) == [5, 6]
    plan = targets[-1]._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Exchange" not in plan
