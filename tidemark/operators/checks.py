"""Checks run before data moves: mapping, schema drift and NULL keys."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.keys import all_not_null, any_null
from tidemark.spec import TableSpec

MISSING_COLUMN = "missing_column"
DUPLICATE_TARGET = "duplicate_target"
KEY_NOT_STAGED = "key_not_staged"
UNMAPPED_COLUMN = "unmapped_column"


class MappingError(ValueError):
    """The mapping cannot be applied to the source schema."""


def mapping_problems(spec: TableSpec, source_schema: StructType) -> list[tuple[str, str]]:
    """``(problem, column)`` pairs for one table; names compare case-sensitively.

    Only ``unmapped_column`` is informational; every other problem stops
    the table before any data is read.
    """
    names = [f.name for f in source_schema.fields]
    present = set(names)
    out = [(MISSING_COLUMN, s) for s in spec.source_columns if s not in present]
    counts = Counter(spec.staging_columns)
    out += [(DUPLICATE_TARGET, t) for t in dict.fromkeys(spec.staging_columns) if counts[t] > 1]
    staged = set(spec.staging_columns)
    out += [(KEY_NOT_STAGED, k) for k in spec.keys if k not in staged]
    mapped = set(spec.source_columns)
    out += [(UNMAPPED_COLUMN, c) for c in names if c not in mapped]
    return out


def require_valid_mapping(spec: TableSpec, source_schema: StructType) -> None:
    bad = [(p, c) for p, c in mapping_problems(spec, source_schema) if p != UNMAPPED_COLUMN]
    if bad:
        raise MappingError(f"{spec.source}: " + ", ".join(f"{p} {c}" for p, c in bad))


def split_null_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose key is complete, and rows with a NULL key part plus ``null_key_columns``.

    ``null_key_columns`` lists the NULL key columns in key order, comma
    separated.  A blank or padded text key is not NULL.
    """
    clean = df.where(all_not_null(keys))
    listed = F.concat_ws(",", *[F.when(F.col(f"`{k}`").isNull(), F.lit(k)) for k in keys])
    quarantined = df.where(any_null(keys)).withColumn("null_key_columns", listed)
    return clean, quarantined


def schema_drift_report(spark, target_schema: StructType, batch_schema: StructType) -> DataFrame:
    """One row per differing column: ``type_changed``, ``missing`` or ``added``, types in simple form."""
    from tidemark.operators.merge import schema_differences

    rows = schema_differences(target_schema.fields, batch_schema.fields)
    return spark.createDataFrame(rows, "column_name string, issue string, staging_type string, batch_type string")
