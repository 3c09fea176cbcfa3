"""Quota periods and the order line mart on small hand-made tables."""

import datetime as dt
from decimal import Decimal

import pytest

from tidemark.jobs.merging import sync_full_schema
from tidemark.operators.order_lines import order_line_mart
from tidemark.operators.periods import period_totals


def day(month, number=1):
    return dt.datetime(2024, month, number)


def test_each_event_counts_in_the_period_it_falls_into(spark):
    periods = spark.createDataFrame([(1, day(4)), (1, day(1)), (1, day(1)), (2, day(3)), (3, day(1)), (4, None)], "p int, start timestamp_ntz")
    events = [(1, day(3, 31), 5), (1, day(4), 7), (1, day(12), 1), (1, day(12), 1), (2, day(2), 9), (2, None, 9), (None, day(5), 9), (9, day(5), 9), (3, day(1), None)]
    events = spark.createDataFrame([(p, t, a and Decimal(a)) for p, t, a in events], "p int, t timestamp_ntz, amount decimal(9,2)")
    got = {(r.p, r.start): (r.events, int(r.total)) for r in period_totals(events, periods, "p", "t", "start", "amount").collect()}
    assert got == {(1, day(1)): (1, 5), (1, day(4)): (3, 9), (2, day(3)): (0, 0), (3, day(1)): (1, 0), (4, None): (0, 0)}


def test_no_line_is_lost_or_doubled(spark):
    def table(rows, columns):
        return spark.createDataFrame([(*r, day(1)) for r in rows], columns + ", modified_date timestamp_ntz")

    lines = table([(1, 1, 1, 7, 2, 10), (1, 2, 9, 7, 1, 20), (2, 1, None, 7, 1, 30), (8, 1, 1, 7, 1, 40), (None, 1, 1, 7, 1, 50)],
                  "sales_order_id int, sales_order_detail_id int, special_offer_id int, product_id int, order_qty int, line_total int")
    orders = table([(1, None, 5, 100, 50, 1), (2, None, 5, 101, None, None), (2, None, 5, 101, None, None), (None, None, 5, 100, 50, 1)],
                   "sales_order_id int, order_date timestamp_ntz, status int, customer_id int, sales_person_id int, territory_id int")
    customers = table([(100, 900), (100, 900), (101, None)], "customer_id int, store_id int")
    stores = table([(900, " Shop "), (None, "nobody's")], "business_entity_id int, name string")
    territories = table([(1, "North", "DE")], "territory_id int, name string, country_region_code string")
    offers = table([(1, "None"), (1, "None")], "special_offer_id int, category string")
    got = order_line_mart(lines, orders, customers, stores, territories, offers).collect()
    assert sorted((r.line_total, r.customer_id, r.store_name, r.territory_name, r.offer_category) for r in got) == [
        (10, 100, " Shop ", "North", "None"), (20, 100, " Shop ", "North", None), (30, 101, None, None, None),
        (40, None, None, None, "None"), (50, None, None, None, "None")]
