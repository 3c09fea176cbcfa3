"""Multiset comparison of a Spark result with DuckDB over the same tables."""

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows(seq):
    return Counter(tuple(norm(v) for v in r) for r in seq)


def assert_matches_sql(df, sql: str, folder: str, check_names: bool = True):
    cols, expected = duck(sql, folder)
    if check_names:
        assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = rows(df.collect())
    want = rows(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
    )
