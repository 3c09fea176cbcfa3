"""Declarative description of what to ingest and where it goes.

A ``TableSpec`` says which source columns to keep, what to call them in
staging, and which staging columns form the merge key.  A ``PipelineSpec``
groups the specs of one source schema.  A ``Layout`` turns an owner, an
environment and a layer into qualified table names, so dev and prod data
never share a table.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

STAMP_COLUMN = "extract_date"
ORIGIN_NAME_COLUMN = "source_name"
# The schema column keeps its historical spelling; it is part of the
# staging schema that downstream readers depend on.
ORIGIN_SCHEMA_COLUMN = "source_departament"


def check_identifier(value: str | None, what: str) -> str:
    """Return ``value`` if it is a plain SQL identifier, else raise."""
    if not value or not isinstance(value, str) or not _IDENT.match(value):
        raise ValueError(f"{what} must be a plain identifier, got {value!r}")
    return value


@dataclass(frozen=True)
class TableSpec:
    """How one source table is staged.

    ``columns`` maps source column names to staging names, in staging
    order.  ``keys`` are staging names.  The extraction stamp is always
    carried into staging after the mapped columns.  ``database_name`` is what
    the source database calls the table, where that differs from ``source``.
    """

    source: str
    stg_name: str
    columns: tuple[tuple[str, str], ...]
    keys: tuple[str, ...]
    modified_col: str = "ModifiedDate"
    dedupe: bool = False
    database_name: str | None = None

    def __post_init__(self) -> None:
        check_identifier(self.source, "source table")
        check_identifier(self.stg_name, "staging name")
        if not self.columns:
            raise ValueError(f"{self.source}: the mapping lists no columns")
        if not self.keys:
            raise ValueError(f"{self.source}: the merge key is empty")

    @classmethod
    def from_dict(cls, source: str, d: Mapping) -> "TableSpec":
        cols = tuple((str(s), str(t)) for s, t in d["stg_columns"].items() if s != STAMP_COLUMN)
        return cls(
            source=source,
            stg_name=d["stg_name"],
            columns=cols,
            keys=tuple(d["primary_key"]),
            modified_col=d.get("modified_col", "ModifiedDate"),
            dedupe=bool(d.get("dedupe", False)),
            database_name=d.get("database_name"),
        )

    @property
    def source_columns(self) -> list[str]:
        return [s for s, _ in self.columns]

    @property
    def staging_columns(self) -> list[str]:
        return [t for _, t in self.columns]

    @property
    def staged_modified_col(self) -> str:
        """Staging name of the change column."""
        for s, t in self.columns:
            if s == self.modified_col:
                return t
        raise ValueError(f"{self.source}: change column {self.modified_col} is not mapped")

    def source_name_of(self, staged: str) -> str:
        """The source column that becomes the staging column ``staged``."""
        return {t: s for s, t in self.columns}[staged]

    def source_keys(self) -> list[str]:
        """The merge key in source column names."""
        return [self.source_name_of(k) for k in self.keys]

    def with_dedupe(self, dedupe: bool = True) -> "TableSpec":
        return replace(self, dedupe=dedupe)


@dataclass(frozen=True)
class PipelineSpec:
    """All tables of one source schema, plus the origin labels of staging."""

    schema: str
    tables: tuple[TableSpec, ...]
    source_name: str = "adventure_works"

    def __post_init__(self) -> None:
        check_identifier(self.schema, "schema")
        names = [t.source for t in self.tables]
        if len(set(names)) != len(names):
            raise ValueError("a source table is mapped twice")

    @classmethod
    def from_dict(cls, d: Mapping, source_name: str | None = None) -> "PipelineSpec":
        tables = tuple(TableSpec.from_dict(name, t) for name, t in d["tables"].items())
        return cls(
            schema=str(d["schema"]).strip(),
            tables=tables,
            source_name=source_name or d.get("source_name", "adventure_works"),
        )

    def table(self, source: str) -> TableSpec:
        for t in self.tables:
            if t.source == source:
                return t
        raise KeyError(f"table {source} is not mapped")

    def database_names(self) -> dict[str, str]:
        """What the source database calls each table."""
        return {t.source: t.database_name or t.source for t in self.tables}

    def restrict(self, names: Iterable[str]) -> "PipelineSpec":
        """Keep only the tables named, in mapping order."""
        wanted = set(names)
        return replace(self, tables=tuple(t for t in self.tables if t.source in wanted))

    def with_dedupe(self, dedupe: bool = True) -> "PipelineSpec":
        return replace(self, tables=tuple(t.with_dedupe(dedupe) for t in self.tables))


@dataclass(frozen=True)
class Layout:
    """Where each layer's tables live for one owner and environment.

    Spark's session catalog has a single level of namespaces, so the
    owner's layer catalog is folded into the namespace name:
    ``{owner}_{layer}__{environment}_{layer}_{schema}``.  ``root`` is the
    storage folder under which each namespace keeps its files.
    Staging tables are split into key ranges of about ``range_rows`` rows, of
    which a load rewrites only those it touches.
    ``staging_buckets`` instead buckets new staging tables by their merge key, so
    an upsert joins the table without shuffling it.  Use it for tables
    whose keys are well spread: a bucket is read by one task, so a key (or
    the NULL key parts) holding a large share of the rows makes one task
    large, where the unbucketed plan lets adaptive execution split it.
    """

    owner: str
    environment: str
    root: str
    schema: str = "sales"
    table_format: str = "parquet"
    staging_buckets: int | None = None
    range_rows: int = 1_000_000
    extra: dict = field(default_factory=dict, compare=False)

    def __post_init__(self) -> None:
        check_identifier(self.owner, "owner")
        check_identifier(self.environment, "environment")
        check_identifier(self.schema, "schema")
        if not self.root:
            raise ValueError("layout root folder is required")

    def namespace(self, layer: str) -> str:
        check_identifier(layer, "layer")
        return f"{self.owner}_{layer}__{self.environment}_{layer}_{self.schema}"

    def namespace_location(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{self.namespace(layer)}"

    def raw_table(self, source: str) -> str:
        return f"{self.namespace('raw')}.raw_{check_identifier(source, 'table')}"

    def staging_table(self, stg_name: str) -> str:
        return f"{self.namespace('stg')}.{check_identifier(stg_name, 'table')}_stg"

    def run_log_table(self, stg_name: str) -> str:
        """Successful loads of one staging table; one log per table, as tables load independently."""
        return f"{self.namespace('stg')}.{check_identifier(stg_name, 'table')}_stg_runs"

    def for_environment(self, environment: str) -> "Layout":
        return replace(self, environment=environment)
