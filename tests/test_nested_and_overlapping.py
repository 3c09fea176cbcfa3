"""Map columns through staging, overlapping loads, database table names and replaceable parts."""

import pytest
from pyspark.sql import functions as F

from tidemark.mapping import sales_pipeline
from tidemark.operators.dedupe import drop_exact_duplicates
from tidemark.operators.merge import upsert
from tidemark.plans.stage import stage_table
from tidemark.sources.jdbc import JdbcSource
from tidemark.sources.tables import OverlappingLoadError, TableStore
from tidemark.spec import Layout, PipelineSpec, TableSpec
from tidemark.streaming.extract import start_raw_stream
from tidemark.workspace import new_run_folder, new_token

NESTED = "K int, M map<string,int>, A array<map<string,int>>, S struct<m:map<string,int>,n:int>, ModifiedDate timestamp_ntz"
SPEC = TableSpec("items", "items", tuple((c, c.lower()) for c in "KMAS") + (("ModifiedDate", "modified_date"),), ("k",))
PIPE = PipelineSpec("sales", (SPEC,))


@pytest.fixture
def store(spark):
    return TableStore(spark, Layout(owner=f"n{new_token()}", environment="dev", root=new_run_folder(spark, "nested")))


def nested(spark, *rows):
    df = spark.createDataFrame([(k, m, [m], (m, k), None) for k, m in rows], NESTED)
    return df.withColumn("extract_date", F.lit("2024-01-01 00:00:00").cast("timestamp"))


def test_a_table_with_maps_is_staged_twice(spark, store):
    stage_table(store, PIPE, SPEC, raw=nested(spark, (1, {"a": 1, "b": 2}), (2, None), (2, None)), dedupe=True, run_time="2024-01-01")
    later = nested(spark, (1, {"b": 2, "a": 1}), (2, {"c": 3}), (2, {"c": 2}), (3, {}))
    result = stage_table(store, PIPE, SPEC, raw=later, dedupe=True, keep_newer=True, run_time="2024-01-02")
    assert result.changes == {"kept": 0, "updated": 1, "unchanged": 1, "inserted": 1}
    staged = {r["k"]: (r["m"], r["a"], r["s"]["m"]) for r in store.read(store.layout.staging_table("items")).collect()}
    assert staged == {k: (m, [m], m) for k, m in {1: {"a": 1, "b": 2}, 2: {"c": 3}, 3: {}}.items()}


def test_equal_maps_in_another_order_are_exact_duplicates(spark):
    rows = nested(spark, (1, {"a": 1, "b": 2}), (1, {"b": 2, "a": 1}), (1, {"a": 1}), (1, None), (1, None))
    left = drop_exact_duplicates(rows)
    assert left.columns == rows.columns and left.count() == 3


def test_a_load_that_overlaps_another_is_refused(spark, store):
    name = store.layout.staging_table("items")
    store.create(spark.createDataFrame([(1, "a")], "k int, v string"), name)
    read_from = store.location(name)
    first = upsert(store.read(name), spark.createDataFrame([(2, "b")], "k int, v string"), ["k"])
    store.upsert(spark.createDataFrame([(3, "c")], "k int, v string"), name, ["k"])
    with pytest.raises(OverlappingLoadError):
        store.replace_contents(first, name, read_from)
    assert sorted(r["k"] for r in store.read(name).collect()) == [1, 3]


def test_a_part_written_again_replaces_itself_only(spark, store):
    name = f"{store.layout.namespace('stg')}.counts"
    for part, n in ((0, 1), (1, 2), (0, 5)):
        store.replace_part(spark.createDataFrame([("x", n)], "v string, n int"), name, "batch_id", part)
    assert sorted(tuple(r) for r in store.read(name).collect()) == [("x", 2, 1), ("x", 5, 0)]


def test_the_database_is_asked_for_its_own_table_names(spark):
    names = sales_pipeline().database_names()
    source = JdbcSource(spark, url="jdbc:example://host/db", driver="org.example.Driver", schema="sales", names=names)
    assert source.qualified("credit_card") == "sales.CreditCard"
    assert source.qualified("sales_customer") == "sales.Customer"


def test_a_stream_refuses_a_raw_table_kept_by_batch_loads(spark, store, tmp_path):
    rows = spark.createDataFrame([(1, None)], "K int, ModifiedDate timestamp_ntz")
    rows.write.parquet(f"{tmp_path}/items")
    store.overwrite(rows, store.layout.raw_table("items"))
    stream = spark.readStream.schema(rows.schema).parquet(f"{tmp_path}/items")
    with pytest.raises(RuntimeError, match="loaded in batches"):
        start_raw_stream(stream, store, "items", cutoff="2024-01-01", checkpoint=f"{store.layout.root}/ck")
