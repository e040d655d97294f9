"""Yearly revenue causes and channel changes on hand-made lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll.plans.customer_changes import channel_crossover, revenue_bridge

LINES = ("order_number string, line string, order_date date, delivery_date date, customer_key string, store_key string, "
         "product_key string, quantity int, currency string, unit_cost_usd decimal(10,3), unit_price_usd decimal(10,3)")


def lines(spark, *sales):
    """Lines of (customer, day, store, quantity) at a price of 2."""
    return spark.createDataFrame(
        [(str(i), "0", dt.date.fromisoformat(day), None, customer, store, "p", quantity, "USD", Decimal(1), Decimal(2))
         for i, (customer, day, store, quantity) in enumerate(sales)], LINES)


def test_every_cause_of_a_change_in_revenue(spark):
    found = revenue_bridge(lines(
        spark, ("back", "2016-05-01", "1", 1), ("more", "2017-01-01", "1", 1), ("lost", "2017-12-31", "1", 3),
        ("same", "2017-03-01", "1", 2), (None, "2017-03-01", "1", 5), ("back", "2018-01-01", "1", 4), ("new", "2018-02-01", "1", 5),
        ("more", "2018-02-01", "1", 2), ("same", "2018-12-31", "1", 2), ("late", "2020-01-01", "1", 1))).collect()
    assert {(r.cause, r.customers, int(r.change)) for r in found if r.year.year == 2018} == {
        ("won_back", 1, 8), ("new", 1, 10), ("more", 1, 2), ("same", 1, 0), ("lost", 1, -6), ("unknown", 0, -10)}
    assert {r.year.year for r in found} == {2017, 2018}  # 2019 has no lines, and 2020 nothing to compare with


def test_customers_who_joined_late_do_not_lower_the_share(spark):
    found = channel_crossover(lines(
        spark, ("a", "2018-01-01", "0", 1), ("a", "2018-01-11", "5", 1), ("b", "2018-01-01", "0", 1), ("b", "2018-01-31", "5", 1),
        ("c", "2018-01-25", "0", 1), ("d", "2018-01-02", "5", 1), ("d", "2018-01-02", "0", 1), (None, "2018-02-01", "5", 1)))
    assert [(r.acquisition_channel, r.days, r.at_risk, r.crossed, round(r.crossed_share, 9)) for r in found.orderBy("days").collect()] == [
        ("online", 0, 4, 1, 0.25), ("online", 10, 2, 1, 0.625), ("online", 30, 1, 1, 1.0)]
