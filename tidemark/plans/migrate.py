"""Changes of the mapping carried into staging tables that already hold rows."""

from __future__ import annotations

from pyspark.sql.types import StructType

from tidemark.operators.checks import require_valid_mapping
from tidemark.sources.tables import TableStore
from tidemark.spec import TableSpec


def add_mapped_columns(store: TableStore, spec: TableSpec, source_schema: StructType) -> list[str]:
    """Add the columns that the mapping has and the staging table lacks; returns their staging names.

    Staged rows have NULL in them until a load brings their keys again, so
    follow up with a full load; rows deleted at the source stay as they are.
    """
    require_valid_mapping(spec, source_schema)
    name = store.layout.staging_table(spec.stg_name)
    present = set(store.schema(name).fieldNames())
    added = {staged: source_schema[source].dataType.simpleString() for source, staged in spec.columns if staged not in present}
    store.add_columns(name, added)
    return list(added)
