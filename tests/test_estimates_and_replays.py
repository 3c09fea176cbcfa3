"""Jobs without an exact SQL statement, checked by brute force or by their error bounds."""

import datetime as dt
import os

import duckdb
import pyarrow.parquet as pq

from tidemark.jobs.history import outage_recovery_backtest
from tidemark.jobs.quality import approx_distinct_keys, change_delay_quantiles
from tidemark.mapping import sales_pipeline
from tidemark.operators.profiling import volume_anomalies

HEADER = sales_pipeline().table("sales_order_header")


def _rank_key(row, order):
    return tuple((0,) if row[c] is None else (1, row[c]) for c in order)


def test_outage_backtest_matches_a_python_replay(spark, sf01):
    rows = pq.read_table(os.path.join(sf01, "sales_order_header.parquet")).to_pylist()
    mapped = HEADER.source_columns
    order = ["ModifiedDate", *[c for c in mapped if c != "ModifiedDate"]]
    runs = [dt.datetime(2024, 12, 20, 13, 45) + dt.timedelta(days=i) for i in range(18)]
    down = {dt.date(2024, 12, 22) + dt.timedelta(days=i) for i in range(10)}
    staged, first = {}, True
    for run in runs:
        if run.date() in down:
            continue
        low = None if first else dt.datetime.combine(run.date() - dt.timedelta(days=7), dt.time())
        batch = {}
        for r in rows:
            m = r["ModifiedDate"]
            if m is None or m > run or (low is not None and m < low):
                continue
            k = r["SalesOrderID"]
            if k not in batch or _rank_key(r, order) > _rank_key(batch[k], order):
                batch[k] = r
        staged.update(batch)
        first = False
    latest = {}
    for r in rows:
        m = r["ModifiedDate"]
        if m is None or m > runs[-1]:
            continue
        k = r["SalesOrderID"]
        if k not in latest or _rank_key(r, order) > _rank_key(latest[k], order):
            latest[k] = r
    expected = set()
    for k, r in latest.items():
        s = staged.get(k)
        if s is None:
            expected.add((k, None, r["ModifiedDate"]))
        elif any(s[c] != r[c] for c in mapped):
            expected.add((k, s["ModifiedDate"], r["ModifiedDate"]))
    got = {tuple(r) for r in outage_recovery_backtest(spark, sf01).collect()}
    assert got == expected and expected


def test_distinct_key_estimates_are_within_five_percent(spark, sf01, odd):
    for folder in (sf01, odd):
        got = {r["table_name"]: (r["approx_keys"], r["rows"]) for r in approx_distinct_keys(spark, folder).collect()}
        for spec in sales_pipeline().tables:
            if spec.source not in got:
                continue
            keys = ", ".join(f'"{k}"' for k in spec.source_keys())
            complete = " AND ".join(f'"{k}" IS NOT NULL' for k in spec.source_keys())
            path = os.path.join(folder, f"{spec.source}.parquet")
            exact, rows = duckdb.sql(
                f"SELECT (SELECT count(*) FROM (SELECT DISTINCT {keys} FROM '{path}' WHERE {complete})), "
                f"(SELECT count(*) FROM '{path}')"
            ).fetchall()[0]
            approx, n = got[spec.source]
            assert n == rows
            if exact < 1000:
                assert approx == exact, spec.source
            else:
                assert abs(approx - exact) <= 0.05 * exact, spec.source


def test_delay_quantiles_rank_within_half_a_percent(spark, sf01):
    path = os.path.join(sf01, "sales_order_header.parquet")
    delays = sorted(
        v
        for (v,) in duckdb.sql(
            f"SELECT date_diff('microsecond', \"OrderDate\", \"ModifiedDate\") / 3600000000.0 FROM '{path}' "
            "WHERE \"OrderDate\" IS NOT NULL AND \"ModifiedDate\" IS NOT NULL"
        ).fetchall()
    )
    n = len(delays)
    for r in change_delay_quantiles(spark, sf01).collect():
        assert r["rows"] == n
        lo = sum(1 for d in delays if d < r["delay_hours"] - 1e-9)
        hi = sum(1 for d in delays if d <= r["delay_hours"] + 1e-9)
        target = r["q"] * n
        assert lo - 0.005 * n <= target <= hi + 0.005 * n, r


def test_volume_spike_is_flagged_and_steady_days_are_not(spark):
    start = dt.date(2024, 1, 1)
    days = [("t", start + dt.timedelta(days=i), 100 + (i % 5), 90) for i in range(40)]
    days[30] = ("t", start + dt.timedelta(days=30), 5000, 4000)
    vol = spark.createDataFrame(days, "table_name string, change_date date, rows bigint, keys bigint")
    flagged = {r["change_date"] for r in volume_anomalies(vol, start + dt.timedelta(days=39)).collect() if r["is_anomaly"]}
    assert flagged == {start + dt.timedelta(days=30)}
