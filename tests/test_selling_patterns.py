"""Hand-made orders, openings and first purchases whose results can be counted by eye."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

from pyspark.sql import functions as F

from test_rules import frame, line
from tillroll.operators.ranking import with_dense_rank
from tillroll.plans import baskets, customers, delivery, openings, products

D = dt.date


def test_affinity_counts_orders_not_lines(spark):
    rows = [line("a", "0", D(2018, 1, 1), product="9"), line("a", "1", D(2018, 1, 1), product="10"),
            line("a", "2", D(2018, 1, 1), product="10", qty=5), line("b", "0", D(2018, 1, 2), product="9"),
            line("c", "0", D(2018, 1, 2), product="7"), line("d", "0", D(2018, 1, 2), product=None)]
    assert [tuple(row) for row in baskets.product_affinity(frame(spark, rows)).collect()] == \
        [("10", "9", 1, 1, 2, 1.0, 0.5, 1.5)]
    assert baskets.product_affinity(frame(spark, rows[3:])).count() == 0
    assert baskets.product_affinity(frame(spark, [])).count() == 0


def test_affinity_of_orders_larger_than_a_block(spark):
    pick, rows = random.Random(1), []
    orders = {f"o{n}": pick.sample(range(60), size) for n, size in enumerate([60, 41, 7, 8, 9, 2, 1])}
    for number, held in orders.items():
        rows += [line(number, str(i), D(2018, 1, 1), product=f"p{key}") for i, key in enumerate(held)]
    expected = Counter(pair for held in orders.values() for pair in combinations(sorted(f"p{key}" for key in held), 2))
    found = baskets.product_affinity(frame(spark, rows), block=8).collect()
    assert {(row.product_a, row.product_b): row.orders_both for row in found} == expected
    assert len(found) == len(expected)


def test_cannibalisation_counts_older_branches_in_both_periods(spark):
    branches = spark.createDataFrame(
        [(1, "A", "x", D(2015, 1, 1)), (2, "A", "x", D(2016, 1, 11)), (3, "A", "x", D(2016, 1, 10)),
         (4, "A", "y", D(2016, 1, 11)), (5, "A", None, D(2016, 1, 11)), (6, "A", "x", D(2016, 1, 1))],
        "branch_id long, country string, state string, open_date date")
    prices = spark.createDataFrame([("p", Decimal("2.000"))], "product_key string, unit_price_usd decimal(10,3)")
    sales = [(1, D(2016, 1, 1), 1), (1, D(2016, 1, 10), 10), (1, D(2016, 1, 11), 100), (1, D(2016, 1, 20), 1000),
             (1, D(2016, 1, 21), 10_000), (6, D(2016, 1, 10), 5), (2, D(2016, 1, 12), 7), (1, None, 3)]
    sales = spark.createDataFrame([(i, *sale[:2], "p", sale[2]) for i, sale in enumerate(sales)],
                                  "sale_id long, branch_id long, sale_date date, product_key string, quantity int")
    found = openings.store_cannibalisation(branches, sales, prices, days=10).collect()
    # Branch 3 opens ten days after the first sale minus one, so its first period isn't covered.
    assert [tuple(row) for row in found] == [
        (2, "A", "x", D(2016, 1, 11), 2, Decimal("32.000"), Decimal("2200.000"), (2200 - 32) / 32)]


def test_retention_leaves_out_customers_whose_period_is_not_over(spark):
    rows = [
        line("1", "0", D(2016, 1, 1), "quick", "0", delivered=D(2016, 1, 3)), line("2", "0", D(2016, 12, 31), "quick"),
        line("3", "0", D(2016, 1, 1), "slow", "0", delivered=D(2016, 1, 11)), line("4", "0", D(2017, 1, 1), "slow"),
        line("5", "0", D(2016, 1, 1), "unknown", "0"), line("6", "0", D(2016, 1, 1), "unknown", "0"),
        line("7", "0", D(2017, 1, 2), "late", "0", delivered=D(2017, 1, 3)), line("8", "0", D(2016, 1, 1), "shop"),
    ]
    lines = frame(spark, rows)
    found = delivery.lead_time_retention(lines, customers.customer_first_purchase(lines)).orderBy("band").collect()
    # 1 January 2017 is 366 days after 1 January 2016, a leap year.
    assert [tuple(row) for row in found] == [(D(2016, 1, 1), "A", 1, 1, 1.0), (D(2016, 1, 1), "C", 2, 0, 0.0)]


def test_colors_of_a_model(spark):
    feed = spark.createDataFrame(
        [("1", "Lamp red", "red"), ("2", "Lamp blue", "blue"), ("3", "Lamp", None), ("4", "Lamp red", "blue"),
         ("5", "Lampred", "red"), ("6", None, "red")], "product_key string, name string, color string")
    lines = frame(spark, [line("a", "0", D(2018, 1, 1), product="1", qty=3), line("a", "1", D(2018, 1, 1), product="3")])
    found = {(row.model, row.color): (row.colors, row.products, row.units, row.units_share)
             for row in products.color_influence(lines, feed).collect()}
    assert found == {
        ("Lamp", "red"): (3, 1, 3, 0.75), ("Lamp", "blue"): (3, 1, 0, 0.0), ("Lamp", None): (3, 1, 1, 0.25),
        ("Lamp red", "blue"): (1, 1, 0, None), ("Lampred", "red"): (1, 1, 0, None), (None, "red"): (1, 1, 0, None)}


def test_dense_rank_over_slices(spark):
    pick = random.Random(4)
    rows = [(pick.choice([1, 1, 1, 2, None]), pick.choice([None, *range(40)])) for _ in range(600)]
    found = with_dense_rank(spark.createDataFrame(rows, "year int, value int"), "value", ["year"], "rank").collect()
    assert len(found) == len(rows)
    for row in found:
        higher = {value for year, value in rows if year == row.year and value is not None
                  and (row.value is None or value > row.value)}
        assert row["rank"] == len(higher) + 1
