"""Column shaping between the raw and staging layers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.keys import quoted
from tidemark.functions.timecols import time_literal
from tidemark.spec import ORIGIN_NAME_COLUMN, ORIGIN_SCHEMA_COLUMN, STAMP_COLUMN, TableSpec


class MissingColumnError(ValueError):
    """A mapped column is absent from the input."""


def _require(df: DataFrame, names: list[str]) -> None:
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise MissingColumnError(f"mapped column(s) missing from the input: {', '.join(missing)}")


def select_mapped(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Only the mapped source columns, in mapping order, names unchanged."""
    _require(df, spec.source_columns)
    return df.select(*[F.col(f"`{s}`") for s in spec.source_columns])


def rename_mapped(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Mapped columns under their staging names, all renamed in one projection.

    Renaming in one ``select`` makes a mapping that swaps two names swap
    the columns instead of producing duplicate names.
    """
    _require(df, spec.source_columns)
    return df.selectExpr(*[f"{quoted(s)} AS {quoted(t)}" for s, t in spec.columns])


def stamp_extraction(df: DataFrame, run_time: str | dt.datetime, column: str = STAMP_COLUMN) -> DataFrame:
    """Add the run's stamp, one timestamp read in the session time zone, as the last column."""
    return df.withColumn(column, time_literal(run_time))


def tag_origin(df: DataFrame, source_name: str, schema: str) -> DataFrame:
    """Add the source database and schema labels as the last two columns."""
    return df.withColumns({ORIGIN_NAME_COLUMN: F.lit(source_name), ORIGIN_SCHEMA_COLUMN: F.lit(schema)})


def to_staging(raw: DataFrame, spec: TableSpec, source_name: str, schema: str) -> DataFrame:
    """Raw rows as staging rows: mapped, renamed, stamp carried over, origin tagged.

    One projection, so the scan reads only the mapped columns and the stamp.
    """
    _require(raw, [*spec.source_columns, STAMP_COLUMN])
    return raw.selectExpr(
        *[f"{quoted(s)} AS {quoted(t)}" for s, t in spec.columns],
        quoted(STAMP_COLUMN),
        f"{_sql_text(source_name)} AS {ORIGIN_NAME_COLUMN}",
        f"{_sql_text(schema)} AS {ORIGIN_SCHEMA_COLUMN}",
    )


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
