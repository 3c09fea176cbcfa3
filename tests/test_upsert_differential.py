"""The upsert against DuckDB's MERGE INTO on random small tables.

Targets may repeat keys and hold NULL keys and values; batches never let
two rows meet one target row (that case is refused, and tested apart).
"""

from collections import Counter

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.merge import upsert

keys = st.one_of(st.none(), st.integers(0, 4))
values = st.one_of(st.none(), st.sampled_from(["a", "b", "c", " a", "A"]))
row = st.tuples(keys, keys, values)


def merge_in_duckdb(target, batch):
    con = duckdb.connect()
    con.execute("CREATE TABLE t (k1 INT, k2 INT, v VARCHAR)")
    con.execute("CREATE TABLE b (k1 INT, k2 INT, v VARCHAR)")
    if target:
        con.executemany("INSERT INTO t VALUES (?, ?, ?)", target)
    if batch:
        con.executemany("INSERT INTO b VALUES (?, ?, ?)", batch)
    con.execute(
        "MERGE INTO t USING b ON t.k1 = b.k1 AND t.k2 = b.k2 "
        "WHEN MATCHED THEN UPDATE SET v = b.v "
        "WHEN NOT MATCHED THEN INSERT VALUES (b.k1, b.k2, b.v)"
    )
    return Counter(con.execute("SELECT * FROM t").fetchall())


def unambiguous(batch):
    complete = [(a, b) for a, b, _ in batch if a is not None and b is not None]
    return len(complete) == len(set(complete))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    target=st.lists(row, max_size=8),
    batch=st.lists(row, max_size=6).filter(unambiguous),
    broadcast=st.booleans(),
)
def test_upsert_equals_merge_into(spark, target, batch, broadcast):
    schema = "k1 int, k2 int, v string"
    out = upsert(
        spark.createDataFrame(target, schema), spark.createDataFrame(batch, schema), ["k1", "k2"], broadcast_batch=broadcast
    )
    assert Counter(tuple(r) for r in out.collect()) == merge_in_duckdb(target, batch)


stamp = st.one_of(st.none(), st.integers(0, 3))
version_row = st.tuples(keys, stamp, values, st.one_of(st.none(), st.integers(-2, 2)))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(version_row, max_size=12))
def test_latest_per_key_equals_qualify_row_number(spark, rows):
    from tidemark.operators.dedupe import latest_per_key

    schema = "k int, m int, v string, w int"
    got = Counter(tuple(r) for r in latest_per_key(spark.createDataFrame(rows, schema), ["k"], "m").collect())
    con = duckdb.connect()
    con.execute("CREATE TABLE t (k INT, m INT, v VARCHAR, w INT)")
    if rows:
        con.executemany("INSERT INTO t VALUES (?, ?, ?, ?)", rows)
    want = Counter(
        con.execute(
            "SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY k ORDER BY m DESC NULLS LAST, "
            "k DESC NULLS LAST, v DESC NULLS LAST, w DESC NULLS LAST) = 1"
        ).fetchall()
    )
    assert got == want
