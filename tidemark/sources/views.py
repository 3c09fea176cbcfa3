"""Restricted views of a source, for replays and backfills of history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import time_literal
from tidemark.spec import PipelineSpec


@dataclass(frozen=True)
class SourceAsOf:
    """The source as it stood at ``instant``: only rows changed by then.

    ``inclusive`` keeps rows changed exactly at ``instant``.  Rows with no
    change time are never visible, as no window could select them.
    """

    source: object
    instant: object
    inclusive: bool = True
    modified_col: str = "ModifiedDate"

    def read(self, table: str) -> DataFrame:
        df = self.source.read(table)
        bound = time_literal(self.instant, df.schema[self.modified_col].dataType)
        col = F.col(f"`{self.modified_col}`")
        return df.where(col <= bound if self.inclusive else col < bound)


@dataclass(frozen=True)
class TransformedSource:
    """A source whose tables pass through a function, e.g. a later snapshot or an added column."""

    source: object
    transform: object

    def read(self, table: str) -> DataFrame:
        return self.transform(table, self.source.read(table))


@dataclass(frozen=True)
class ByDatabaseName:
    """Any source, asked for a pipeline's tables by schema and name as the database knows them."""

    source: object
    pipeline: PipelineSpec

    def name(self, table: str) -> str:
        return f"{self.pipeline.schema}.{self.pipeline.database_names()[table]}"

    def read(self, table: str) -> DataFrame:
        return self.source.read(self.name(table))
