"""Order lines with what their orders, customers, stores, territories and offers say about them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.dedupe import latest_per_key


def _one_per_key(table: DataFrame, key: str, **columns: str) -> DataFrame:
    """The latest row's columns under new names, once per key, so a join with them cannot double a row."""
    needed = dict.fromkeys([key, "modified_date", *columns.values()])
    latest = latest_per_key(table.where(F.col(key).isNotNull()).select(*needed), [key], "modified_date")
    return latest.select(*[F.col(source).alias(name) for name, source in columns.items()])


def order_line_mart(
    lines: DataFrame, orders: DataFrame, customers: DataFrame, stores: DataFrame, territories: DataFrame, offers: DataFrame
) -> DataFrame:
    """One row per row of ``lines``; what a line refers to and is NULL or missing leaves its columns NULL.

    All tables are staging tables.  Orders meet their customers, stores and
    territories first, since there are fewer orders than lines, and customers
    without a store take no part in the join with stores, so NULL references
    don't gather in one task.  Lines and orders are joined by order id, whose
    rows spread evenly.
    """
    store_names = _one_per_key(customers.where("store_id is not null"), "customer_id", customer_id="customer_id", store="store_id").join(
        _one_per_key(stores, "business_entity_id", store="business_entity_id", store_name="name"), "store").drop("store")
    places = _one_per_key(territories, "territory_id", territory_id="territory_id", territory_name="name", country_region_code="country_region_code")
    kept = ["order_date", "status", "customer_id", "sales_person_id", "territory_id"]
    placed = _one_per_key(orders, "sales_order_id", sales_order_id="sales_order_id", **{c: c for c in kept})
    placed = placed.join(store_names, "customer_id", "left").join(places, "territory_id", "left")
    categories = _one_per_key(offers, "special_offer_id", special_offer_id="special_offer_id", offer_category="category")
    lines = lines.select("sales_order_id", "sales_order_detail_id", "special_offer_id", "product_id", "order_qty", "line_total")
    return lines.join(placed, "sales_order_id", "left").join(categories, "special_offer_id", "left").select(
        "sales_order_id", "sales_order_detail_id", "order_date", "status", "customer_id", "store_name", "sales_person_id",
        "territory_name", "country_region_code", "product_id", "offer_category", "order_qty", "line_total")
