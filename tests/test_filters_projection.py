"""Extraction windows and column shaping."""

import datetime as dt

import pytest

from tidemark.functions.timecols import lookback_cutoff
from tidemark.operators.checks import MappingError, mapping_problems, require_valid_mapping, split_null_keys
from tidemark.operators.filters import modified_lookback, modified_since
from tidemark.operators.projection import MissingColumnError, rename_mapped, select_mapped, to_staging
from tidemark.spec import Layout, TableSpec

NOW = "2024-03-05 13:45:00"
STAMPS = [
    dt.datetime(2024, 2, 26, 23, 59, 59),
    dt.datetime(2024, 2, 27, 0, 0, 0),
    dt.datetime(2024, 2, 27, 6, 0, 0),
    dt.datetime(2024, 3, 5, 0, 0, 0),
    dt.datetime(2030, 1, 1, 0, 0, 0),
    None,
]


@pytest.fixture
def changes(spark):
    return spark.createDataFrame([(i, s) for i, s in enumerate(STAMPS)], "id int, ModifiedDate timestamp_ntz")


def kept(df):
    return sorted(r["id"] for r in df.collect())


def test_lookback_floors_to_midnight(changes):
    assert kept(modified_lookback(changes, "ModifiedDate", NOW, 7)) == [1, 2, 3, 4]
    assert kept(modified_lookback(changes, "ModifiedDate", NOW, 0)) == [3, 4]


def test_explicit_cutoff_is_not_floored(changes):
    assert kept(modified_since(changes, "ModifiedDate", "2024-02-27 06:00:00")) == [2, 3, 4]
    assert lookback_cutoff(NOW, 7) == dt.datetime(2024, 2, 27)


def test_cutoff_must_be_a_timestamp(changes):
    with pytest.raises(ValueError):
        modified_since(changes, "ModifiedDate", "yesterday")


def test_filter_is_pushed_to_the_scan(spark, tmp_path, changes):
    path = str(tmp_path / "t")
    changes.write.parquet(path)
    plan = modified_since(spark.read.parquet(path), "ModifiedDate", "2024-02-27 06:00:00")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ModifiedDate" in plan


SPEC = TableSpec("t", "t", (("A", "a"), ("B", "b"), ("ModifiedDate", "modified_date")), ("a",))


def test_swapped_names_swap_cleanly(spark):
    df = spark.createDataFrame([(1, 2)], "A int, B int")
    swap = TableSpec("t", "t", (("A", "B"), ("B", "A")), ("A",))
    out = rename_mapped(df, swap)
    assert out.columns == ["B", "A"] and tuple(out.collect()[0]) == (1, 2)


def test_missing_mapped_column_is_named(spark):
    df = spark.createDataFrame([(1, None)], "A int, ModifiedDate timestamp_ntz")
    with pytest.raises(MissingColumnError, match="B"):
        select_mapped(df, SPEC)


def test_unmapped_columns_stay_out_of_staging(spark):
    df = spark.createDataFrame([(1, 2, None, "x", None)], "A int, B int, ModifiedDate timestamp_ntz, Extra string, extract_date timestamp")
    out = to_staging(df, SPEC, "adventure_works", "sales")
    assert out.columns == ["a", "b", "modified_date", "extract_date", "source_name", "source_departament"]


def test_mapping_problems(spark):
    bad = TableSpec("t", "t", (("A", "a"), ("B", "a"), ("Z", "z")), ("k",))
    schema = spark.createDataFrame([(1, 2, 3)], "A int, B int, C int").schema
    assert set(mapping_problems(bad, schema)) == {
        ("missing_column", "Z"),
        ("duplicate_target", "a"),
        ("key_not_staged", "k"),
        ("unmapped_column", "C"),
    }
    with pytest.raises(MappingError):
        require_valid_mapping(bad, schema)


def test_null_key_split(spark):
    # made-up cart rows: a blank id is not NULL
    df = spark.createDataFrame([(1, " ", None), (2, None, None), (None, "7", 1)], "i int, c string, d int")
    clean, quarantined = split_null_keys(df, ["i", "c"])
    assert [r["i"] for r in clean.collect()] == [1]
    assert {(r["i"], r["null_key_columns"]) for r in quarantined.collect()} == {(2, "c"), (None, "i")}


def test_layout_names_and_validation():
    lay = Layout(owner="ana", environment="dev", root="/x")
    assert lay.raw_table("orders") == "ana_raw__dev_raw_sales.raw_orders"
    assert lay.staging_table("customer") == "ana_stg__dev_stg_sales.customer_stg"
    with pytest.raises(ValueError):
        Layout(owner=None, environment="dev", root="/x")
