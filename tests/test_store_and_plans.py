"""Table store and the stage plan: first load, empty batches, refusals and failures."""

import pytest
from pyspark.sql import functions as F

from tidemark.operators.merge import AmbiguousMatchError
from tidemark.plans.extract import extract_all
from tidemark.plans.stage import stage_table
from tidemark.sources.tables import TableStore
from tidemark.spec import Layout, PipelineSpec, TableSpec
from tidemark.workspace import new_run_folder, new_token

SPEC = TableSpec("items", "items", (("K", "k"), ("V", "v"), ("ModifiedDate", "modified_date")), ("k",))
PIPE = PipelineSpec("sales", (SPEC,))


@pytest.fixture
def store(spark):
    layout = Layout(owner=f"t{new_token()}", environment="dev", root=new_run_folder(spark, "test"))
    return TableStore(spark, layout)


def raw(spark, data):
    df = spark.createDataFrame(data, "K int, V string, ModifiedDate timestamp_ntz")
    return df.withColumn("extract_date", F.lit("2024-01-01 00:00:00").cast("timestamp"))


def test_first_load_keeps_duplicates_and_empty_batch_creates_nothing(spark, store):
    name = store.layout.staging_table("items")
    assert stage_table(store, PIPE, SPEC, raw=raw(spark, []), run_time="2024-01-01").action == "skipped"
    assert not store.exists(name)
    stage_table(store, PIPE, SPEC, raw=raw(spark, [(1, "x", None), (1, "y", None)]), run_time="2024-01-01")
    assert store.read(name).count() == 2


def test_ambiguous_batch_is_refused_and_target_kept(spark, store):
    name = store.layout.staging_table("items")
    stage_table(store, PIPE, SPEC, raw=raw(spark, [(1, "a", None)]), run_time="2024-01-01")
    with pytest.raises(AmbiguousMatchError):
        stage_table(store, PIPE, SPEC, raw=raw(spark, [(1, "x", None), (1, "y", None)]), run_time="2024-01-02")
    assert [tuple(r)[:2] for r in store.read(name).collect()] == [(1, "a")]
    stage_table(store, PIPE, SPEC, raw=raw(spark, [(1, "x", None), (1, "y", None)]), dedupe=True, run_time="2024-01-02")
    assert [tuple(r)[:2] for r in store.read(name).collect()] == [(1, "y")]


def test_overwrite_replaces_and_keeps_schema_of_empty_window(spark, store):
    name = store.layout.raw_table("items")
    store.overwrite(raw(spark, [(1, "a", None)]), name)
    store.overwrite(raw(spark, []), name)
    assert store.read(name).count() == 0 and store.read(name).columns == ["K", "V", "ModifiedDate", "extract_date"]


def test_one_failing_table_does_not_stop_the_others(spark, store):
    class Source:
        def read(self, table):
            if table == "broken":
                raise RuntimeError("source unavailable")
            return spark.createDataFrame([(1, None)], "K int, ModifiedDate timestamp_ntz")

    report = extract_all(Source(), store, ["a", "broken", "b"], run_time="2024-01-01", cutoff="2000-01-01")
    assert set(report.results) == {"a", "b"} and set(report.failures) == {"broken"}
    with pytest.raises(RuntimeError, match="broken"):
        report.raise_for_failures()


def test_folder_source_streams_a_table_stored_as_part_files(spark, tmp_path):
    from tidemark.sources.files import FolderSource

    df = spark.createDataFrame([(i, None) for i in range(10)], "K int, ModifiedDate timestamp_ntz")
    df.repartition(3).write.parquet(str(tmp_path / "items.parquet"))
    stream = FolderSource(spark, str(tmp_path)).stream("items", max_files_per_trigger=1)
    q = stream.writeStream.format("memory").queryName("items_stream_test").trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.table("items_stream_test").count() == 10


def test_store_upsert_creates_then_merges_keeping_newer_rows(spark, store):
    name = f"{store.layout.namespace('stg')}.pairs"
    schema = "k int, m int, v string"
    store.upsert(spark.createDataFrame([(1, 5, "a"), (2, 1, "b")], schema), name, ["k"])
    store.upsert(spark.createDataFrame([(1, 4, "old"), (2, 2, "new"), (3, 1, "c")], schema), name, ["k"], keep_newer=["m", "v"])
    assert sorted(tuple(r) for r in store.read(name).collect()) == [(1, 5, "a"), (2, 2, "new"), (3, 1, "c")]
    assert not store.supports_merge
    with pytest.raises(RuntimeError):
        store.merge(spark.createDataFrame([(1, 1, "x")], schema), name, ["k"])


def test_jdbc_source_takes_credentials_and_checks_partitioning(spark):
    from tidemark.sources.jdbc import JdbcPartitioning, JdbcSource

    # made-up connection details for the test; nothing is contacted
    src = JdbcSource(spark, url="jdbc:example://host/db", driver="org.example.Driver", user="u", password="p", schema="sales")
    assert src.properties()["user"] == "u" and src.properties()["driver"] == "org.example.Driver"
    assert src.qualified("credit_card") == "sales.credit_card"
    with pytest.raises(ValueError):
        src.qualified("credit_card; drop table x")
    with pytest.raises(ValueError):
        JdbcPartitioning("CreditCardID", 10, 1, 4)
    with pytest.raises(ValueError):
        JdbcPartitioning("CreditCardID", 1, 10, 0)


def test_stage_refuses_a_broken_mapping_before_reading(spark, store):
    from tidemark.operators.checks import MappingError

    broken = TableSpec("items", "items", (("K", "k"), ("V", "k"), ("ModifiedDate", "modified_date")), ("k",))
    with pytest.raises(MappingError, match="duplicate_target"):
        stage_table(store, PipelineSpec("sales", (broken,)), broken, raw=raw(spark, [(1, "a", None)]), run_time="2024-01-01")


def test_chunked_backfill_resumes_after_the_last_committed_window(spark, store):
    import datetime as dt

    from tidemark.plans.replay import chunked_backfill, month_windows

    class Source:
        def read(self, table):
            rows = [(k, f"v{k}-{m}", dt.datetime(2024, m, 10)) for k in range(5) for m in range(1, 7) if (k + m) % 2]
            return spark.createDataFrame(rows, "K int, V string, ModifiedDate timestamp_ntz")

    windows = month_windows("2024-01", "2024-06")
    assert chunked_backfill(Source(), store, PIPE, "items", windows[:3]) == 3
    assert chunked_backfill(Source(), store, PIPE, "items", windows) == 3
    got = sorted((r["k"], r["v"], r["extract_date"]) for r in store.read(store.layout.staging_table("items")).collect())
    expected = []
    for k in range(5):
        m = max(m for m in range(1, 7) if (k + m) % 2)
        expected.append((k, f"v{k}-{m}", dt.datetime(2024, m + 1, 1)))
    assert got == expected


def test_append_matches_columns_by_name_and_refuses_other_columns(spark, store):
    name = store.layout.raw_table("items")
    store.append(spark.createDataFrame([(1, "a")], "K int, V string"), name)
    store.append(spark.createDataFrame([("b", 2)], "V string, K int"), name)
    assert sorted(tuple(r) for r in store.read(name).collect()) == [(1, "a"), (2, "b")]
    with pytest.raises(RuntimeError):
        store.append(spark.createDataFrame([(3, "c", 1)], "K int, V string, X int"), name)
