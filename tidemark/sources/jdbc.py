"""Relational sources read over JDBC.

A table is read in parallel partitions when a numeric, never-changing
column and its bounds are given: Spark issues one range query per
partition, and the bounds set only the stride, so rows outside them land
in the first or last partition and none are lost or read twice.  The
change filter is applied as a DataFrame predicate, which Spark pushes into
each partition's SQL, with the cutoff bound as a typed literal instead of
pasted text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tidemark.spec import check_identifier


@dataclass(frozen=True)
class JdbcPartitioning:
    column: str
    lower_bound: int
    upper_bound: int
    num_partitions: int

    def __post_init__(self) -> None:
        check_identifier(self.column, "partition column")
        if self.num_partitions < 1:
            raise ValueError("num_partitions must be at least 1")
        if self.upper_bound < self.lower_bound:
            raise ValueError("upper_bound must not be below lower_bound")


@dataclass(frozen=True)
class JdbcSource:
    """Tables ``{schema}.{table}`` of one database, with caller-supplied credentials.

    ``names`` gives the database's own names of tables that are known by another here.
    """

    spark: SparkSession
    url: str
    driver: str
    user: str | None = None
    password: str | None = None
    schema: str | None = None
    partitioning: dict[str, JdbcPartitioning] = field(default_factory=dict)
    fetch_size: int = 10_000
    names: dict[str, str] = field(default_factory=dict)

    def properties(self) -> dict[str, str]:
        props = {"driver": self.driver, "fetchsize": str(self.fetch_size)}
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        return props

    def qualified(self, table: str) -> str:
        table = check_identifier(self.names.get(table, table), "table")
        return f"{check_identifier(self.schema, 'schema')}.{table}" if self.schema else table

    def read(self, table: str) -> DataFrame:
        part = self.partitioning.get(table)
        if part is None:
            return self.spark.read.jdbc(self.url, self.qualified(table), properties=self.properties())
        return self.spark.read.jdbc(
            self.url,
            self.qualified(table),
            column=part.column,
            lowerBound=part.lower_bound,
            upperBound=part.upper_bound,
            numPartitions=part.num_partitions,
            properties=self.properties(),
        )
