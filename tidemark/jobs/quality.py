"""Data-quality reports over the source tables, used to plan and police ingestion."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.context import RUN_TIME, SALES_TABLES
from tidemark.mapping import sales_pipeline
from tidemark.operators import profiling
from tidemark.sources.files import FolderSource

_SALES = sales_pipeline()

# References between the source tables: (child table, column, parent table, column).
RELATIONS = [
    ("sales_order_detail", "SalesOrderID", "sales_order_header", "SalesOrderID"),
    ("sales_order_header_sales_reason", "SalesOrderID", "sales_order_header", "SalesOrderID"),
    ("sales_order_header", "CustomerID", "sales_customer", "CustomerID"),
    ("sales_order_header", "CreditCardID", "credit_card", "CreditCardID"),
    ("sales_order_header", "CurrencyRateID", "currency_rate", "CurrencyRateID"),
    ("sales_order_header", "TerritoryID", "sales_territory", "TerritoryID"),
    ("sales_customer", "StoreID", "store", "BusinessEntityID"),
    ("sales_order_detail", "SpecialOfferID", "special_offer", "SpecialOfferID"),
    ("person_credit_card", "CreditCardID", "credit_card", "CreditCardID"),
]


def _tables(spark: SparkSession, source_dir: str):
    source = FolderSource(spark, source_dir)
    return source, [_SALES.table(t) for t in SALES_TABLES]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def foreign_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reference between source tables: child rows and values pointing at no parent row."""
    source = FolderSource(spark, source_dir)
    return _union(
        [
            profiling.orphans(source.read(c), cc, source.read(p), pc, f"{c}.{cc}>{p}.{pc}")
            for c, cc, p, pc in RELATIONS
        ]
    )


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source table: how far its merge key is from unique, and its exact repeat rows."""
    source, specs = _tables(spark, source_dir)
    return _union([profiling.key_uniqueness(source.read(t.source), t.source_keys(), t.source) for t in specs])


def freshness_per_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source table: latest change up to the run, hours since it, future and undated rows."""
    source, specs = _tables(spark, source_dir)
    return _union([profiling.freshness(source.read(t.source), t.modified_col, RUN_TIME, t.source) for t in specs])


def daily_change_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changed rows and changed merge keys per table and calendar day."""
    source, specs = _tables(spark, source_dir)
    return _union([profiling.daily_volume(source.read(t.source), t.source_keys(), t.modified_col, t.source) for t in specs])


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values of every column of every source table."""
    source, specs = _tables(spark, source_dir)
    return _union([profiling.column_profile(source.read(t.source), t.source) for t in specs])


def approx_distinct_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct complete merge keys per table, from one pass over each."""
    source, specs = _tables(spark, source_dir)
    return profiling.distinct_keys_estimate(_union([profiling.key_hashes(source.read(t.source), t.source_keys(), t.source) for t in specs]))


def change_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours from order to header change at the 50th, 90th, 99th and 99.9th percentiles."""
    df = FolderSource(spark, source_dir).read("sales_order_header")
    return profiling.delay_quantiles(df, "OrderDate", "ModifiedDate", [0.5, 0.9, 0.99, 0.999])


def approx_heavy_keys(spark: SparkSession, source_dir: str, min_share: float = 0.015) -> DataFrame:
    """Products holding at least 1.5% of order lines or cart items, with their share."""
    source = FolderSource(spark, source_dir)
    parts = []
    for table in ("sales_order_detail", "shopping_cart_item"):
        df = source.read(table).select("ProductID")
        parts.append(profiling.heavy_values(df, "ProductID", df.count(), min_share, table))
    return _union(parts).withColumnRenamed("ProductID", "product_id")


def change_volume_anomaly(spark: SparkSession, source_dir: str, run_time: str = RUN_TIME) -> DataFrame:
    """Days whose change volume departs from the trailing four weeks of the same table, up to the last whole day before the run."""
    yesterday = date.fromisoformat(run_time[:10]) - timedelta(days=1)
    return profiling.volume_anomalies(daily_change_volume(spark, source_dir), yesterday)
