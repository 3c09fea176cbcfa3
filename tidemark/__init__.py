"""Incremental table ingestion on Spark.

Reads recently changed rows from a source (JDBC, Parquet or any Spark
reader), lands them in a raw layer stamped with the extraction time, maps
and renames their columns, tags their origin, optionally keeps the latest
row per key, and upserts them into staging tables by single or composite
key.  Everything is expressed as DataFrame plans so Catalyst can prune,
push down and pick join strategies.
"""

from tidemark.spec import Layout, PipelineSpec, TableSpec

__all__ = ["Layout", "PipelineSpec", "TableSpec"]
