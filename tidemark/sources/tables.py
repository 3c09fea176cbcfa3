"""Raw and staging tables in Spark's catalog.

Tables are external tables whose files sit under the layout's root.
Parquet tables cannot be overwritten while they are being read, and
overwriting the folder of a table that the new contents are computed from
would delete its input.  So every write goes to a new version folder, and
only after the write has committed does the catalog entry move to it
(``ALTER TABLE ... SET LOCATION``).  A failed or interrupted write leaves
the previous version in place and readable.  Old version folders are kept;
they are the table's history.

Staging tables are split by ranges of their merge key, each with a location of
its own, and a load rewrites only the ranges its batch touches.

Formats with a native ``MERGE`` (Delta Lake, Iceberg) can be chosen with
``Layout.table_format``; the store then merges in place instead of
rewriting (see ``tidemark.plans.stage``).
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.sources.ranges import KEY_PROPERTY, LOAD_PROPERTY, RANGE_COLUMN, WIDTH_PROPERTY, KeyRanges
from tidemark.spec import Layout


# The stamp of the run that appended a row, in microseconds since 1970, for tables whose appends can be repeated.
RUN_COLUMN = "append_run"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


class OverlappingLoadError(RuntimeError):
    """Another load replaced the table after this one had read it."""


@dataclass
class TableStore:
    spark: SparkSession
    layout: Layout

    LAYERS = ("raw", "stg")

    # ------------------------------------------------------------------ names
    def ensure_namespace(self, layer: str) -> str:
        ns = self.layout.namespace(layer)
        loc = self.layout.namespace_location(layer)
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{ns}` LOCATION '{loc}'")
        return ns

    def _table_root(self, name: str) -> str:
        table = name.split(".")[1]
        return f"{self.layout.namespace_location(self._layer(name))}/{table}"

    def _new_version_path(self, name: str) -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return f"{self._table_root(name)}/v{stamp}-{uuid.uuid4().hex[:8]}"

    # ------------------------------------------------------------------ reads
    def exists(self, name: str) -> bool:
        return bool(self.spark.catalog.tableExists(name))

    def read(self, name: str, ranges: list[int] | None = None) -> DataFrame:
        """The table's rows, or only those in the given key ranges, whose other files are not opened."""
        table = self.spark.table(name)
        if ranges is not None:
            table = table.where(F.col(RANGE_COLUMN).isin(ranges))
        return table.drop(RANGE_COLUMN, RUN_COLUMN)

    def schema(self, name: str) -> StructType:
        return self.read(name).schema

    # ----------------------------------------------------------------- writes
    def _write_version(self, df: DataFrame, name: str) -> str:
        path = self._new_version_path(name)
        self._writer(df).save(path)
        return path

    def _writer(self, df: DataFrame):
        """Writes a new folder.  Tables are written often and kept as history, so Parquet files are packed tighter than by default."""
        writer = df.write.format(self.layout.table_format).mode("errorifexists")
        return writer.option("compression", "zstd") if self.layout.table_format.lower() == "parquet" else writer

    def _register(self, name: str, path: str, schema: StructType) -> None:
        self.spark.catalog.createTable(name, path=path, source=self.layout.table_format, schema=schema)

    def create(self, df: DataFrame, name: str, bucket_by: tuple[int, list[str]] | None = None) -> None:
        """Create a table that must not exist yet.

        ``bucket_by = (n, columns)`` buckets it (Parquet-like formats only):
        rows are first hash-partitioned by those columns into ``n`` tasks,
        so each task writes the one file of its bucket.
        """
        self.ensure_namespace(self._layer(name))
        if self.exists(name):
            raise RuntimeError(f"table {name} already exists")
        if bucket_by and not self.supports_merge:
            n, cols = bucket_by
            path = self._new_version_path(name)
            self._bucketed_writer(df.repartition(n, *[F.col(f"`{c}`") for c in cols]), n, cols).option(
                "path", path
            ).saveAsTable(name)
            return
        path = self._write_version(df, name)
        self._register(name, path, df.schema)

    def overwrite(self, df: DataFrame, name: str) -> None:
        """Replace contents and schema; an empty ``df`` leaves an empty table with its schema."""
        self.ensure_namespace(self._layer(name))
        path = self._write_version(df, name)
        if self.exists(name) and self._same_schema(self.schema(name), df.schema):
            self._point_to(name, path)
            return
        if self.exists(name):
            self.spark.sql(f"DROP TABLE {_quote(name)}")
        self._register(name, path, df.schema)

    def replace_contents(self, df: DataFrame, name: str, read_from: str | None = None) -> None:
        """New contents with the same schema, possibly computed from the table itself.

        ``read_from`` is the table's location when ``df`` read it.  If another
        load has moved the table since, its rows would be lost, so the
        replacement is refused and the load must be run again.
        """
        if not self.exists(name):
            raise RuntimeError(f"table {name} does not exist")
        if not self._same_schema(self.schema(name), df.schema):
            raise RuntimeError(f"new contents of {name} change its schema")
        buckets = self.bucket_spec(name)
        if buckets is None:
            path = self._write_version(df, name)
            self._require_unmoved(name, read_from)
            self._point_to(name, path)
            return
        # Bucketed files can only be written through a catalog table: write the
        # new version as a helper table, move the table to its folder, forget it.
        n, cols = buckets
        path = self._new_version_path(name)
        helper = f"{name}__next_{uuid.uuid4().hex[:8]}"
        self._bucketed_writer(df, n, cols).option("path", path).saveAsTable(helper)
        try:
            self._require_unmoved(name, read_from)
            self._point_to(name, path)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {_quote(helper)}")

    def replace_part(self, df: DataFrame, name: str, column: str, value: int) -> None:
        """Make ``df`` the table's rows with ``column = value``; all other rows stay.

        The table is created on first use, partitioned by the integer
        ``column``, which ``df`` must not have.
        """
        self.ensure_namespace(self._layer(name))
        if not self.exists(name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
            self.spark.sql(
                f"CREATE TABLE {_quote(name)} ({columns}, `{column}` BIGINT) USING {self.layout.table_format} "
                f"PARTITIONED BY (`{column}`) LOCATION '{self._table_root(name)}'"
            )
        path = self._write_version(df, name)
        part = f"PARTITION (`{column}` = {int(value)})"
        self.spark.sql(f"ALTER TABLE {_quote(name)} ADD IF NOT EXISTS {part} LOCATION '{path}'")
        self.spark.sql(f"ALTER TABLE {_quote(name)} {part} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(name)

    # ------------------------------------------------------------- key ranges
    def create_in_ranges(self, df: DataFrame, name: str, ranges: KeyRanges, touched: list[int]) -> None:
        """Create a table split by key ranges from rows that lie in the ``touched`` ones."""
        self.ensure_namespace(self._layer(name))
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        paths = self._write_ranges(df, name, ranges, touched)
        self.spark.sql(
            f"CREATE TABLE {_quote(name)} ({columns}, `{RANGE_COLUMN}` BIGINT) USING {self.layout.table_format} "
            f"PARTITIONED BY (`{RANGE_COLUMN}`) LOCATION '{self._table_root(name)}' "
            f"TBLPROPERTIES ('{KEY_PROPERTY}' = '{ranges.key}', '{WIDTH_PROPERTY}' = '{ranges.width}')"
        )
        self._point_ranges_to(name, paths)

    def key_ranges(self, name: str) -> KeyRanges | None:
        """How the table is split, or None when it is one piece."""
        found = {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {_quote(name)}").collect()}
        if KEY_PROPERTY not in found:
            return None
        return KeyRanges(found[KEY_PROPERTY], int(found[WIDTH_PROPERTY]), found.get(LOAD_PROPERTY, ""))

    def staged_ranges(self, name: str) -> set[int]:
        """The key ranges that have rows."""
        return {int(r[0].split("=")[1]) for r in self.spark.sql(f"SHOW PARTITIONS {_quote(name)}").collect()}

    def replace_ranges(self, df: DataFrame, name: str, ranges: KeyRanges, touched: list[int]) -> None:
        """Make ``df`` the rows of the ``touched`` key ranges; the others keep their files.

        ``ranges`` is what ``key_ranges`` gave before ``df`` read the table: if
        another load has written since, the replacement is refused.  Ranges
        are switched one after the other once all are written.  After a stop in between, each is whole,
        old or new, and running the load again completes them.
        """
        if not self._same_schema(self.schema(name), df.schema):
            raise RuntimeError(f"new contents of {name} change its schema")
        paths = self._write_ranges(df, name, ranges, touched)
        now = self.key_ranges(name)
        if now is None or now.last_load != ranges.last_load:
            raise OverlappingLoadError(f"{name} was changed while this load ran; run the load again")
        self._point_ranges_to(name, paths)

    def _write_ranges(self, df: DataFrame, name: str, ranges: KeyRanges, touched: list[int]) -> dict[int, str]:
        path = self._new_version_path(name)
        paths = {r: f"{path}/{RANGE_COLUMN}={r}" for r in touched}
        if len(touched) == 1:
            self._writer(df).save(paths[touched[0]])
        else:
            # Each task writes its rows of every range as they are: shuffling the table once more would cost more than the extra files.
            dealt = df.withColumn(RANGE_COLUMN, ranges.of(ranges.key))
            self._writer(dealt).partitionBy(RANGE_COLUMN).save(path)
        return paths

    def _point_ranges_to(self, name: str, paths: dict[int, str]) -> None:
        table = _quote(name)
        self.spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{LOAD_PROPERTY}' = '{uuid.uuid4().hex}')")
        staged = self.staged_ranges(name)
        fresh = " ".join(f"PARTITION (`{RANGE_COLUMN}` = {r}) LOCATION '{path}'" for r, path in paths.items() if r not in staged)
        if fresh:
            self.spark.sql(f"ALTER TABLE {table} ADD {fresh}")
        for r, path in paths.items():
            if r in staged:
                self.spark.sql(f"ALTER TABLE {table} PARTITION (`{RANGE_COLUMN}` = {r}) SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(name)

    def range_location(self, name: str, key_range: int) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)} PARTITION (`{RANGE_COLUMN}` = {key_range})").where("col_name = 'Location'")
        return rows.collect()[0]["data_type"]

    def append_run(self, df: DataFrame, name: str, run_time: dt.datetime) -> None:
        """Add one run's rows, matching columns by name; a repeated run replaces what it added before.

        Each run is a part of the table with a location of its own, attached
        only once it is written, so a failed attempt leaves nothing behind.
        """
        if self.exists(name):
            if RUN_COLUMN not in self.spark.table(name).columns:
                raise RuntimeError(f"{name} does not keep its runs apart; append to a table of its own")
            target = self.schema(name)
            self._require_names(target, df.schema, name)
            df = df.select(*[f"`{f.name}`" for f in target.fields])
        self.replace_part(df, name, RUN_COLUMN, (run_time - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1))

    def add_columns(self, name: str, columns: dict[str, str]) -> None:
        """Add columns (name to type) after the present ones; rows already there have NULL in them, and no file is rewritten."""
        if columns:
            listed = ", ".join(f"`{column}` {kind}" for column, kind in columns.items())
            self.spark.sql(f"ALTER TABLE {_quote(name)} ADD COLUMNS ({listed})")

    def bucket_spec(self, name: str) -> tuple[int, list[str]] | None:
        """The table's bucket count and columns, or None when it is not bucketed."""
        info = {r["col_name"]: r["data_type"] for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()}
        if "Num Buckets" not in info:
            return None
        cols = [c.strip().strip("`") for c in info["Bucket Columns"].strip("[]").split(",")]
        return int(info["Num Buckets"]), cols

    def _bucketed_writer(self, df: DataFrame, n: int, cols: list[str]):
        return self._writer(df).bucketBy(n, *cols)

    def append_bucketed(self, df: DataFrame, name: str, buckets: int, keys: list[str], part: str) -> None:
        """Add rows to a table bucketed by ``keys`` and partitioned by ``part``; creates it on first use."""
        self.ensure_namespace(self._layer(name))
        writer = df.write.format(self.layout.table_format).mode("append").partitionBy(part).bucketBy(buckets, *keys)
        writer = writer if self.exists(name) else writer.option("path", self._new_version_path(name))
        writer.saveAsTable(name)

    def forget(self, name: str) -> None:
        """Take a table out of the catalog; its files stay."""
        self.spark.sql(f"DROP TABLE {_quote(name)}")

    def append(self, df: DataFrame, name: str) -> None:
        """Add rows, matching columns by name; creates the table on first use."""
        if not self.exists(name):
            self.create(df, name)
            return
        target = self.schema(name)
        self._require_names(target, df.schema, name)
        df.select(*[f"`{f.name}`" for f in target.fields]).write.insertInto(name)

    MERGE_FORMATS = ("delta", "iceberg")

    @property
    def supports_merge(self) -> bool:
        """True when the table format rewrites only the files a ``MERGE`` touches."""
        return self.layout.table_format.lower() in self.MERGE_FORMATS

    def merge(self, batch: DataFrame, name: str, keys, keep_newer=None) -> None:
        """Upsert in place with ``MERGE INTO`` (Delta Lake or Iceberg tables only).

        Matched rows are replaced whole and new keys inserted, as the
        rewrite path does; keys compare with ``=``.  With ``keep_newer`` (a
        column ordering) a matched row is replaced only by a batch row that
        is not lower in that ordering.
        """
        if not self.supports_merge:
            raise RuntimeError(f"format {self.layout.table_format} has no MERGE")
        view = f"batch_{uuid.uuid4().hex[:12]}"
        batch.createOrReplaceTempView(view)
        try:
            on = " AND ".join(f"t.`{k}` = s.`{k}`" for k in keys)
            when = ""
            if keep_newer:
                cols = ", ".join(f"{{a}}.`{c}`" for c in keep_newer)
                when = f" AND struct({cols.format(a='s')}) >= struct({cols.format(a='t')})"
            self.spark.sql(
                f"MERGE INTO {_quote(name)} AS t USING `{view}` AS s ON {on} "
                f"WHEN MATCHED{when} THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *"
            )
        finally:
            self.spark.catalog.dropTempView(view)

    def upsert(self, batch: DataFrame, name: str, keys, keep_newer=None) -> None:
        """Create the table from ``batch``, or upsert into it (in place where the format allows)."""
        if not self.exists(name):
            self.create(batch, name)
        elif self.supports_merge:
            self.merge(batch, name, keys, keep_newer)
        else:
            from tidemark.operators.merge import upsert

            read_from = self.location(name)
            self.replace_contents(upsert(self.read(name), batch, keys, keep_newer=keep_newer), name, read_from)

    def location(self, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").where("col_name = 'Location'")
        return rows.collect()[0]["data_type"]

    # ---------------------------------------------------------------- helpers
    def _require_unmoved(self, name: str, read_from: str | None) -> None:
        if read_from is not None and self.location(name) != read_from:
            raise OverlappingLoadError(f"{name} was replaced while this load ran; run the load again")

    def _point_to(self, name: str, path: str) -> None:
        self.spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(name)

    def _layer(self, name: str) -> str:
        ns = name.split(".")[0]
        for layer in self.LAYERS:
            if ns == self.layout.namespace(layer):
                return layer
        raise ValueError(f"table {name} is outside the layout of {self.layout.owner}/{self.layout.environment}")

    @staticmethod
    def _same_schema(a: StructType, b: StructType) -> bool:
        return [(f.name, f.dataType.simpleString()) for f in a.fields] == [
            (f.name, f.dataType.simpleString()) for f in b.fields
        ]

    @staticmethod
    def _require_names(target: StructType, incoming: StructType, name: str) -> None:
        want = {f.name: f.dataType.simpleString() for f in target.fields}
        got = {f.name: f.dataType.simpleString() for f in incoming.fields}
        if want != got:
            raise RuntimeError(f"appended rows do not match the columns of {name}: {sorted(set(want.items()) ^ set(got.items()))}")
