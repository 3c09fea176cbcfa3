"""Intermediate tables in the shared folder, which a lost executor cannot take with it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.workspace import new_run_folder


def written(rows: DataFrame, name: str) -> DataFrame:
    """Write the rows once to the cluster's shared folder and read them back."""
    folder = new_run_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
