"""Upsert semantics on small hand-built tables."""

import datetime as dt
from collections import Counter

import pytest

from tidemark.operators.dedupe import latest_per_key
from tidemark.operators.merge import (
    SchemaDriftError,
    ambiguous_matches,
    change_log,
    upsert,
    upsert_with_actions,
)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def kv(spark, data, schema="k int, v string"):
    return spark.createDataFrame(data, schema)


@pytest.mark.parametrize("broadcast", [False, True])
def test_keep_update_insert(spark, broadcast):
    out = upsert(kv(spark, [(1, "a"), (2, "b")]), kv(spark, [(2, "B"), (3, "C")]), ["k"], broadcast_batch=broadcast)
    assert rows(out) == Counter([(1, "a"), (2, "B"), (3, "C")])


@pytest.mark.parametrize("broadcast", [False, True])
def test_null_value_overwrites_and_null_key_never_matches(spark, broadcast):
    out = upsert(kv(spark, [(1, "a"), (None, "x")]), kv(spark, [(1, None), (None, "y")]), ["k"], broadcast_batch=broadcast)
    assert rows(out) == Counter([(1, None), (None, "x"), (None, "y")])


def test_duplicate_target_keys_take_one_copy_each(spark):
    out = upsert(kv(spark, [(1, "a"), (1, "b")]), kv(spark, [(1, "Z")]), ["k"])
    assert rows(out) == Counter([(1, "Z"), (1, "Z")])


def test_duplicate_new_keys_are_all_inserted(spark):
    out = upsert(kv(spark, [(1, "a")]), kv(spark, [(2, "x"), (2, "y")]), ["k"])
    assert rows(out) == Counter([(1, "a"), (2, "x"), (2, "y")])


def test_ambiguous_match_is_reported(spark):
    report = ambiguous_matches(kv(spark, [(1, "a"), (5, "q")]), kv(spark, [(1, "x"), (1, "y"), (2, "z"), (2, "w")]), ["k"])
    assert rows(report) == Counter([(1, 2)])


def test_composite_key_needs_every_part(spark):
    schema = "k1 int, k2 int, v string"
    out = upsert(
        spark.createDataFrame([(1, 1, "a"), (1, 2, "b")], schema),
        spark.createDataFrame([(1, 2, "B"), (2, 1, "c")], schema),
        ["k1", "k2"],
    )
    assert rows(out) == Counter([(1, 1, "a"), (1, 2, "B"), (2, 1, "c")])


def test_history_key_adds_versions_and_older_batch_wins(spark):
    schema = "k int, m timestamp_ntz, v string"
    jan1, jan2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    out = upsert(
        spark.createDataFrame([(1, jan1, "a")], schema),
        spark.createDataFrame([(1, jan1, "a"), (1, jan2, "b")], schema),
        ["k", "m"],
    )
    assert rows(out) == Counter([(1, jan1, "a"), (1, jan2, "b")])
    older = upsert(spark.createDataFrame([(1, jan2, "new")], schema), spark.createDataFrame([(1, jan1, "old")], schema), ["k"])
    assert rows(older) == Counter([(1, jan1, "old")])


def test_keep_newer_refuses_an_older_version(spark):
    schema = "k int, m timestamp_ntz, v string"
    jan1, jan2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    out = upsert(
        spark.createDataFrame([(1, jan2, "new"), (2, jan1, "x")], schema),
        spark.createDataFrame([(1, jan1, "old"), (2, jan1, "x")], schema),
        ["k"],
        keep_newer=["m", "k", "v"],
    )
    assert rows(out) == Counter([(1, jan2, "new"), (2, jan1, "x")])


def test_type_drift_is_refused(spark):
    with pytest.raises(SchemaDriftError) as err:
        upsert(kv(spark, [(1, "a")]), spark.createDataFrame([(1, 5)], "k int, v int"), ["k"])
    assert err.value.differences == [("v", "type_changed", "string", "int")]


def test_actions_add_up_to_the_result(spark):
    target = kv(spark, [(1, "a"), (2, "b"), (3, "c"), (None, "n")])
    batch = kv(spark, [(2, "b"), (3, "C"), (4, "d"), (None, "m")])
    out = upsert_with_actions(target, batch, ["k"])
    assert rows(out.select("action")) == Counter(
        [("kept",), ("kept",), ("unchanged",), ("updated",), ("inserted",), ("inserted",)]
    )
    log = change_log(target, batch, ["k"], "k", ["k", "v"])
    assert dict((r["k"], r["action"]) for r in log.collect()) == {2: "unchanged", 3: "update", 4: "insert", None: "insert"}


def test_latest_per_key_orders_by_change_then_columns_null_lowest(spark):
    schema = "k int, m int, v string"
    df = spark.createDataFrame([(1, None, "z"), (1, 5, None), (1, 5, "b"), (1, 5, "b"), (2, None, None), (2, None, "x"), (None, 1, "q"), (None, 2, "r")], schema)
    out = latest_per_key(df, ["k"], "m")
    assert rows(out) == Counter([(1, 5, "b"), (2, None, "x"), (None, 2, "r")])
    assert out.columns == ["k", "m", "v"]


def test_upsert_matches_a_brute_force_merge(spark):
    import random

    rnd = random.Random(7)
    for _ in range(5):
        target = [(rnd.choice([None, 1, 2, 3, 4]), rnd.choice(["a", "b", None])) for _ in range(8)]
        keys = [k for k, _ in target]
        batch_keys = rnd.sample([None, 1, 2, 5, 6, 7], 4)
        batch = [(k, rnd.choice(["x", "y", None])) for k in batch_keys]
        expected = Counter()
        for k, v in target:
            hits = [b for b in batch if k is not None and b[0] == k]
            expected.update(hits if hits else [(k, v)])
        for b in batch:
            if b[0] is None or b[0] not in keys:
                expected[b] += 1
        assert rows(upsert(kv(spark, target), kv(spark, batch), ["k"])) == expected


def test_validity_ranges_across_days_and_a_hot_key(spark):
    from tidemark.operators.history import validity_ranges

    base = dt.datetime(2024, 1, 1)
    stamps = [base + dt.timedelta(hours=7 * i) for i in range(40)]
    rows_in = [(1, t, i) for i, t in enumerate(stamps)] + [(1, stamps[3], 99), (2, base, 5), (2, None, 6), (3, base, 1)]
    df = spark.createDataFrame(rows_in, "k int, m timestamp_ntz, v int")
    out = {(r["k"], r["valid_from"]): (r["valid_to"], r["v"], r["is_current"]) for r in validity_ranges(df, ["k"], "m", ["v"]).collect()}
    expected = {}
    for i, t in enumerate(stamps):
        nxt = stamps[i + 1] if i + 1 < len(stamps) else None
        expected[(1, t)] = (nxt, 99 if i == 3 else i, nxt is None)
    expected[(2, base)] = (None, 5, True)
    expected[(3, base)] = (None, 1, True)
    assert out == expected
