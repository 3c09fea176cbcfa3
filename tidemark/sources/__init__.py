"""Where rows come from and where tables are kept.

A source is anything with ``read(table) -> DataFrame``: a folder of
Parquet (or other) files, or a relational database over JDBC.  The
``TableStore`` keeps raw and staging tables in Spark's catalog.
"""

from tidemark.sources.files import FolderSource
from tidemark.sources.jdbc import JdbcSource
from tidemark.sources.tables import TableStore

__all__ = ["FolderSource", "JdbcSource", "TableStore"]
