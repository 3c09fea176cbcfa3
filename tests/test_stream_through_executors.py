"""A change stream reaches staging through the executors, not through the driver."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators.merge import upsert_with_actions
from tidemark.sources.tables import TableStore
from tidemark.spec import Layout, PipelineSpec, TableSpec
from tidemark.streaming.upsert import start_staging_stream
from tidemark.workspace import new_run_folder, new_token

SPEC = TableSpec("items", "items", (("K", "k"), ("V", "v"), ("ModifiedDate", "modified_date")), ("k",), dedupe=True)


def test_large_micro_batches_are_not_broadcast(spark, tmp_path, monkeypatch):
    plans = []

    def seen(*args, **kwargs):
        merged = upsert_with_actions(*args, **kwargs)
        plans.append(merged._jdf.queryExecution().executedPlan().toString())
        return merged

    monkeypatch.setattr("tidemark.plans.stage.upsert_with_actions", seen)
    source = str(tmp_path / "items")
    for i, first in enumerate((0, 20_000)):
        rows = spark.range(first, first + 40_000, 1, 1).select(F.col("id").alias("K"), F.lit(f"load {i}").alias("V"))
        rows.withColumn("ModifiedDate", F.lit(dt.datetime(2024, 1, 1 + i)).cast("timestamp_ntz")).write.mode("append").parquet(source)
    store = TableStore(spark, Layout(owner=f"s{new_token()}", environment="dev", root=new_run_folder(spark, "stream")))
    stream = spark.readStream.schema(spark.read.parquet(source).schema).option("maxFilesPerTrigger", 1).parquet(source)
    start_staging_stream(stream, store, PipelineSpec("sales", (SPEC,)), "items", checkpoint=str(tmp_path / "checkpoint")).awaitTermination()
    assert len(plans) == 1 and "Broadcast" not in plans[0]
    staged = store.read(store.layout.staging_table("items"))
    assert staged.count() == 60_000 and staged.where("v = 'load 1'").count() == 40_000
