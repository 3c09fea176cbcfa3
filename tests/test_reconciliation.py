"""Staging compared with the source's current rows."""

import datetime as dt
import re

from tidemark.operators.history import reconcile

SCHEMA = "id long, a long, b long, note string, modified timestamp_ntz"
OLD, NEW = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


def test_any_differing_column_is_found_without_moving_whole_rows(spark):
    staged = spark.createDataFrame([(1, None, 5, "x", OLD), (2, 1, 1, None, OLD), (3, 1, 1, "x", OLD), (4, 1, None, "x", OLD)], SCHEMA)
    current = spark.createDataFrame([(1, 5, None, "x", OLD), (2, 1, 1, None, OLD), (3, 1, 1, "x", NEW), (5, 1, 1, "x", NEW)], SCHEMA)
    found = reconcile(staged, current, ["id"], staged.columns, "modified")
    assert sorted(map(tuple, found.collect())) == [
        (1, "stale", OLD, OLD), (3, "stale", OLD, NEW), (4, "only_in_staging", OLD, None), (5, "missing_in_staging", None, NEW)
    ]
    assert not re.search(r"note#\d+ AS", found._jdf.queryExecution().optimizedPlan().toString())
