"""A folder holding one file set per source table."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tidemark.spec import check_identifier


@dataclass(frozen=True)
class FolderSource:
    """Tables stored as ``{folder}/{table}.{format}`` (a file or a folder of files).

    A table's schema is read from its files once per source object and
    reused, so repeated reads in one run skip Spark's footer-reading job.
    ``files`` gives the file names of tables that are asked for by other names,
    such as a database's own.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    files: dict = field(default_factory=dict, compare=False)
    _schemas: dict = field(default_factory=dict, compare=False, repr=False)

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{check_identifier(self.files.get(table, table), 'table')}.{self.file_format}"

    def read(self, table: str) -> DataFrame:
        path = self.path(table)
        known = self._schemas.get(path)
        if known is not None:
            return self.spark.read.format(self.file_format).schema(known).load(path)
        df = self.spark.read.format(self.file_format).load(path)
        self._schemas[path] = df.schema
        return df

    def stream(self, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The table read as a stream of newly arriving files.

        A table stored as a folder of part files is streamed from that
        folder; a table stored as one file is picked out of the source
        folder by its file name.
        """
        schema = self.read(table).schema
        reader = self.spark.readStream.schema(schema).format(self.file_format)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        files = self.read(table).inputFiles()
        if not files or f"/{table}.{self.file_format}/" in files[0]:
            return reader.load(self.path(table))
        return reader.option("pathGlobFilter", f"{table}.{self.file_format}").load(self.folder)
