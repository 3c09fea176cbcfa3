"""Physical plans: the shapes that keep the jobs cheap at scale."""

import pytest

from tidemark.operators.dedupe import latest_per_key
from tidemark.operators.merge import upsert
from tidemark.operators.profiling import orphans


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def tables(spark, tmp_path):
    target = spark.range(0, 2000).selectExpr("id AS k", "CAST(id % 7 AS STRING) AS v", "id % 13 AS m")
    batch = spark.range(1500, 2500).selectExpr("id AS k", "'new' AS v", "id % 13 AS m")
    target.write.parquet(str(tmp_path / "t"))
    batch.write.parquet(str(tmp_path / "b"))
    return spark.read.parquet(str(tmp_path / "t")), spark.read.parquet(str(tmp_path / "b"))


def test_broadcast_upsert_never_shuffles_the_target(spark, tables):
    target, batch = tables
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(upsert(target, batch, ["k"], broadcast_batch=True))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    # the only shuffle carries the distinct matched keys, already reduced map-side
    assert text.count("Exchange hashpartitioning") == 1
    after_exchange = text.split("Exchange hashpartitioning")[1]
    assert after_exchange.lstrip().split("\n")[1].strip().startswith("+- HashAggregate")


def test_shuffled_upsert_reuses_the_dedupe_partitioning(spark, tables):
    target, batch = tables
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        latest = latest_per_key(batch, ["k"], "m")
        text = plan(upsert(target, latest, ["k"]))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in text and "LeftOuter" in text
    # one exchange for the target, one inside the dedupe aggregate, none added after it
    outer = text.split("SortMergeJoin")[1].split("SortMergeJoin")[0]
    assert outer.count("Exchange hashpartitioning") == 2


def test_latest_per_key_combines_map_side(spark, tables):
    _, batch = tables
    text = plan(latest_per_key(batch, ["k"], "m"))
    assert "partial_max" in text
    assert "Window" not in text


def test_orphan_count_aggregates_before_the_join(spark, tables):
    target, batch = tables
    text = plan(orphans(batch, "k", target, "k", "b.k>t.k"))
    join_at = text.index("Join")
    assert "partial_count" in text[join_at:]


def test_bucketed_staging_is_joined_without_shuffling_it(spark):
    from tidemark.sources.tables import TableStore
    from tidemark.spec import Layout
    from tidemark.workspace import new_run_folder, new_token

    store = TableStore(spark, Layout(owner=f"b{new_token()}", environment="dev", root=new_run_folder(spark, "bucketed"), staging_buckets=8))
    name = store.layout.staging_table("items")
    target = spark.range(0, 5000).selectExpr("id AS k", "CAST(id % 7 AS STRING) AS v")
    store.create(target, name, bucket_by=(8, ["k"]))
    batch = spark.range(4000, 6000).selectExpr("id AS k", "'new' AS v")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = upsert(store.read(name), batch, ["k"])
        text = plan(merged)
        store.replace_contents(merged, name)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Bucketed: true" in text
    # only the batch is shuffled: once for the outer join, once for the anti join
    assert text.count("Exchange hashpartitioning") == 2
    assert store.bucket_spec(name) == (8, ["k"])
    out = store.read(name)
    assert out.count() == 6000 and out.where("v = 'new'").count() == 2000


def test_extraction_window_is_a_pushed_down_scan_without_shuffle(spark, tmp_path):
    from tidemark.operators.filters import modified_since
    from tidemark.operators.projection import stamp_extraction

    path = str(tmp_path / "src")
    spark.range(0, 100).selectExpr("id AS K", "timestamp_ntz'2024-01-01 00:00:00' + make_interval(0, 0, 0, CAST(id AS INT)) AS ModifiedDate").write.parquet(path)
    window = stamp_extraction(modified_since(spark.read.parquet(path), "ModifiedDate", "2024-02-01 00:00:00"), "2024-03-01 00:00:00")
    text = plan(window)
    assert "Exchange" not in text
    assert "GreaterThanOrEqual(ModifiedDate" in text
    assert window.count() == 100 - 31
