"""Hand-built cases for the rules that an obvious Spark call would get wrong.

Rows are made up for the tests; odd rows (NULLs, repeats, ties) are included on
purpose.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.functions.measures import frequency_band, lead_time_band
from tillroll.functions.money import money_to_decimal
from tillroll.functions.text import money_text, percent_text
from tillroll.operators.heavy_hitters import frequent_items
from tillroll.operators.running import descending_running_total
from tillroll.plans import approx, currency, customers, delivery, loading, products, quality, sales
from tillroll.sources.schemas import ORDER_LINES, SHOPS

LINE_SCHEMA = ORDER_LINES.simpleString()[len("struct<"):-1].replace(":", " ") + \
    ", unit_cost_usd decimal(10,3), unit_price_usd decimal(10,3)"
D = dt.date


def line(order, line_no, day, customer="c1", store="5", product="p1", qty=1, price="10.000",
         cost="4.000", delivered=None, currency="USD"):
    return (order, line_no, day, delivered, customer, store, product, qty, currency,
            Decimal(cost) if cost is not None else None, Decimal(price) if price is not None else None)


def frame(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_money_rule(spark):
    texts = ["$1,200.50 ", "1.2345", "1e2", "10000000", "", "  $ 1,234.5 ", "N/A", "-0.0005",
             "$ 86.20", "12.", ".5", None, "9999999.9994", "1 000"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(money_to_decimal(F.col("t"))).collect()]
    assert got == [Decimal("1200.500"), Decimal("1.235"), None, None, None, Decimal("1234.500"), None,
                   Decimal("-0.001"), Decimal("86.200"), None, None, None, Decimal("9999999.999"), None]


def test_display_text(spark):
    df = spark.createDataFrame([(Decimal("1234.125"), 0.12345), (Decimal("-0.001"), -0.00001), (None, None),
                                (Decimal("-1234567.005"), 2.5)], "m decimal(38,3), r double")
    got = [tuple(r) for r in df.select(money_text(F.col("m")), percent_text(F.col("r"))).collect()]
    assert got == [("1,234.13", "12.35%"), ("0.00", "0.00%"), (None, None), ("-1,234,567.01", "250.00%")]


def test_bands(spark):
    df = spark.createDataFrame([(-1,), (3,), (4,), (9,), (10,), (None,)], "d int")
    assert [r[0] for r in df.select(lead_time_band(F.col("d"))).collect()] == ["A", "A", "B", "B", "C", "C"]
    df = spark.createDataFrame([(1,), (2,), (3,), (5,), (6,)], "n int")
    assert [r[0] for r in df.select(frequency_band(F.col("n"))).collect()] == ["1-2", "1-2", "3-5", "3-5", "6+"]


def test_growth_skips_missing_years_and_zero_base(spark):
    rows = [line("1", "0", D(2016, 3, 1), price="100.000"), line("2", "0", D(2018, 3, 1), price="150.000"),
            line("3", "0", D(2019, 3, 1), price="0.000", cost="0.000"),
            line("4", "0", D(2020, 3, 1), price="5.000")]
    got = {r["year"].year: r for r in sales.annual_performance(frame(spark, rows)).collect()}
    assert got[2016]["revenue_growth"] is None
    assert got[2018]["revenue_growth"] == pytest.approx(0.5)
    assert got[2019]["revenue_growth"] == pytest.approx(-1.0)
    assert got[2020]["revenue_growth"] is None
    assert got[2019]["gross_margin"] is None


def test_lead_time_mean_truncates_and_total_is_over_orders(spark):
    rows = [line("1", "0", D(2016, 1, 1), store="0", delivered=D(2016, 1, 3)),
            line("2", "0", D(2016, 1, 1), store="0", delivered=D(2016, 1, 3)),
            line("3", "0", D(2016, 1, 1), store="0", delivered=D(2016, 1, 3)),
            line("3", "1", D(2016, 1, 1), store="0", delivered=D(2016, 1, 3)),
            line("4", "0", D(2017, 1, 1), store="0", delivered=D(2017, 1, 11)),
            line("5", "0", D(2017, 1, 1), store="0", delivered=D(2016, 12, 31)),
            line("6", "0", D(2017, 1, 1), store="0", delivered=None),
            line("7", "0", D(2017, 1, 1), store="3", delivered=D(2017, 1, 2))]
    got = {r["year_label"]: tuple(r)[1:] for r in delivery.lead_time_summary(frame(spark, rows)).collect()}
    assert got == {"2016": (2, 2, 2), "2017": (10, 4, -1), "Total": (10, 3, -1)}
    bands = {(r["year"].year, r["band"]): r["orders"] for r in delivery.lead_time_bands(frame(spark, rows)).collect()}
    assert bands == {(2016, "A"): 3, (2017, "A"): 1, (2017, "C"): 2}


def test_first_touch_tie_goes_online_and_new_customers_stay_in_year(spark):
    rows = [line("1", "0", D(2018, 12, 31), customer="a", store="5"),
            line("2", "0", D(2018, 12, 31), customer="a", store="0"),
            line("3", "0", D(2019, 1, 1), customer="a", store="5"),
            line("4", "0", D(2017, 6, 1), customer="b", store="7"),
            line("5", "0", D(2017, 6, 2), customer="b", store="0"),
            line("6", "0", D(2017, 6, 2), customer=None, store="0")]
    lines = frame(spark, rows)
    first = {r["customer_key"]: (r["first_date"], r["acquisition_channel"])
             for r in customers.customer_first_purchase(lines).collect()}
    assert first == {"a": (D(2018, 12, 31), "online"), "b": (D(2017, 6, 1), "physical")}
    ties = {r["customer_key"]: r["n_channels"] for r in customers.first_day_channel_count(lines).collect()}
    assert ties == {"a": 2, "b": 1}
    new = {(r["year"].year, r["acquisition_channel"], r["sales_channel"]): r["orders"]
           for r in customers.new_customer_channel_migration(lines).collect()}
    assert new == {(2018, "online", "online"): 1, (2018, "online", "physical"): 1,
                   (2017, "physical", "physical"): 1, (2017, "physical", "online"): 1}
    every = {(r["year"].year, r["acquisition_channel"], r["sales_channel"])
             for r in customers.channel_migration(lines).collect()}
    assert (2017, None, "online") in every and (2019, "online", "physical") in every


def test_lifetime_value_per_acquisition_cohort(spark):
    rows = [
        # a: online and physical on the first day (online wins), one order over two days
        line("1", "0", D(2017, 3, 1), customer="a", store="0", qty=2),
        line("2", "0", D(2017, 3, 1), customer="a", store="5", qty=1),
        line("3", "0", D(2018, 1, 5), customer="a", store="5", qty=1),
        line("3", "1", D(2018, 1, 9), customer="a", store="5", qty=1, price=None),
        # b: physical first, then nothing else
        line("4", "0", D(2017, 7, 1), customer="b", store="5", qty=3),
        # no customer key: left out
        line("5", "0", D(2017, 7, 1), customer=None, store="5", qty=9),
    ]
    got = {(r["first_year"].year, r["acquisition_channel"]): r.asDict()
           for r in customers.customer_lifetime_value(frame(spark, rows)).collect()}
    assert set(got) == {(2017, "online"), (2017, "physical")}
    a, b = got[(2017, "online")], got[(2017, "physical")]
    assert (a["customers"], a["orders"], a["units"]) == (1, 3, 5)
    assert a["revenue"] == Decimal("40.000") and a["gross_profit"] == Decimal("24.000")
    assert a["mean_lifetime_days"] == (D(2018, 1, 9) - D(2017, 3, 1)).days
    assert (b["customers"], b["orders"], b["units"], b["revenue"]) == (1, 1, 3, Decimal("30.000"))
    assert b["mean_lifetime_days"] == 0 and b["revenue_per_customer"] == 30.0


def test_customer_segments_band_edges(spark):
    last = D(2019, 12, 31)
    rows = [
        line("1", "0", last, customer="a"),                                  # 0 days
        line("2", "0", last - dt.timedelta(days=90), customer="b"),          # 90 days: first band
        line("3", "0", last - dt.timedelta(days=91), customer="c"),          # 91 days: second band
        line("4", "0", last - dt.timedelta(days=365), customer="d"),
        line("5", "0", last - dt.timedelta(days=366), customer="e"),
        line("6", "0", D(2017, 1, 1), customer="e"),
        line("7", "0", D(2017, 1, 2), customer="e"),
        line("8", "0", last, customer=None, qty=50),                         # no customer: left out
    ]
    got = {(r["recency_band"], r["frequency_band"]): (r["customers"], r["orders"])
           for r in customers.customer_segments(frame(spark, rows)).collect()}
    assert got == {("0-90", "1-2"): (2, 2), ("91-365", "1-2"): (2, 2), ("366+", "3-5"): (1, 3)}
    later = customers.customer_segments(frame(spark, rows), as_of=last + dt.timedelta(days=1))
    assert {r["recency_band"]: r["customers"] for r in later.filter("frequency_band = '1-2'").collect()} == {
        "0-90": 1, "91-365": 2, "366+": 1}
    shares = [r["revenue_share"] for r in customers.customer_segments(frame(spark, rows)).collect()]
    assert abs(sum(shares) - 1.0) < 1e-12


def test_pareto_ties_break_on_text_key_and_cutoff_is_strict(spark):
    rows = [line(str(i), "0", D(2016, 1, 1), product=f"p{i:02d}", qty=4) for i in range(25)]
    top = products.top_products_by_units(frame(spark, rows)).collect()
    assert [(r["product_key"], r["running_share"]) for r in top] == [("p00", 0.04), ("p01", 0.08)]
    rows = [line("1", "0", D(2016, 1, 1), product="big", qty=10)] + [
        line(str(i), "0", D(2016, 1, 1), product=f"s{i}", qty=9) for i in range(2, 12)]
    assert products.top_products_by_units(frame(spark, rows)).count() == 0


def test_bucketed_running_total_equals_plain_window(spark):
    rng = random.Random(11)
    data = [(f"k{i}", rng.choice([None, rng.randint(-50, 200), 7, 7, 7])) for i in range(400)] + [(None, 7)]
    df = spark.createDataFrame(data, "k string, m int")
    got = {r["k"]: (r["running_total"], r["total"]) for r in
           descending_running_total(df, "k", "m", buckets=16).collect()}
    order = Window.orderBy(F.col("m").desc_nulls_last(), F.col("k").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    plain = df.select("k", F.sum("m").over(order).alias("rt"), F.sum("m").over(Window.partitionBy()).alias("t"))
    want = {r["k"]: (r["rt"], r["t"]) for r in plain.collect()}
    assert got == want


def test_running_total_splits_a_value_shared_by_most_rows(spark):
    data = [(f"k{i:04d}", 5) for i in range(900)] + [(f"h{i}", 100 - i) for i in range(100)]
    df = spark.createDataFrame(data, "k string, m int")
    curve = descending_running_total(df, "k", "m", buckets=8)
    got = {r["k"]: r["running_total"] for r in curve.collect()}
    order = Window.orderBy(F.col("m").desc_nulls_last(), F.col("k").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    want = {r["k"]: r["rt"] for r in df.select("k", F.sum("m").over(order).alias("rt")).collect()}
    assert got == want
    tied_slices = curve.filter(F.col("m") == 5).select("_bucket").distinct().count()
    assert tied_slices > 1


def test_sales_keys(spark):
    base = (D(2019, 1, 1), None, "c", "5", "p", 1, "USD")
    rows = [("1", "0", *base), ("1", "0", *base),
            ("2", "0", *base), ("2", "0", D(2019, 1, 2), None, "c", "5", "p", 1, "USD"),
            (None, "0", *base), ("3", None, *base), ("9" * 101, "0", *base),
            ("4", "0", D(2019, 1, 1), None, None, None, None, None, None),
            ("4", "0", D(2019, 1, 1), None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, ORDER_LINES)
    kept, rejected = loading.sales_table(df)
    assert sorted(r["order_number"] for r in kept.collect()) == ["1", "4"]
    assert rejected.count() == 5
    dupes = {r["order_number"]: (r["n_rows"], r["n_distinct"]) for r in quality.check_duplicate_keys(df).collect()}
    assert dupes == {"1": (2, 1), "2": (2, 2), "4": (2, 1)}


def test_store_area_check(spark):
    rows = [("1", "A", "s", " 1107", None), ("2", "A", "s", "0", None), ("3", "A", "s", None, None),
            ("4", "A", "s", "abc", None), ("0", "Online", "Online", None, None), ("5", "A", "s", "0.0", None)]
    df = spark.createDataFrame(rows, SHOPS)
    assert sorted(r["store_key"] for r in quality.check_store_area(df).collect()) == ["2", "3", "4", "5"]


def test_heavy_hitters_bounds_against_brute_force(spark):
    rng = random.Random(5)
    data = [(rng.choice(["hot"] * 30 + [f"p{i}" for i in range(300)] + [None]), rng.randint(1, 10))
            for _ in range(20000)]
    df = spark.createDataFrame(data, "item string, w int").repartition(7)
    total = sum(w for _, w in data)
    true = {}
    for k, w in data:
        true[k] = true.get(k, 0) + w
    found = {r["item"]: r["est"] for r in frequent_items(df, "item", "w", 0.005, 0.001).collect()}
    for k, w in true.items():
        if w >= 0.005 * total:
            assert k in found
        if w < 0.004 * total:
            assert k not in found
    for k, est in found.items():
        assert true[k] - 0.001 * total <= est <= true[k]


def test_approx_customers_exact_below_sketch_size(spark):
    rows = [line(str(i), "0", D(2016 + i % 3, 1, 1), customer=f"c{i % 900}", store=str(i % 2))
            for i in range(5000)]
    got = {(r["year"].year, r["channel"]): r["customers"]
           for r in approx.approx_customers_per_year(frame(spark, rows)).collect()}
    lines = frame(spark, rows)
    want = {(r[0].year, r[1]): r[2] for r in lines.groupBy(
        F.trunc("order_date", "year"), F.when(F.col("store_key") == "0", "online").otherwise("physical")).agg(
        F.count_distinct("customer_key")).collect()}
    assert got == want


def test_money_with_a_line_end_does_not_convert(spark):
    df = spark.createDataFrame([("12\n",), ("12",)], "t string").select(money_to_decimal(F.col("t")))
    assert [r[0] for r in df.collect()] == [None, Decimal("12.000")]


def test_an_empty_customer_key_counts_as_a_customer(spark):
    rows = [line("o1", "0", D(2019, 1, 1), customer=c) for c in ("", "a", "b", None)]
    found = approx.approx_customers_per_year(spark.createDataFrame(rows, LINE_SCHEMA)).collect()
    assert [r["customers"] for r in found] == [3]


def test_a_priced_line_without_quantity_is_unconverted(spark):
    rates = spark.createDataFrame([(D(2019, 1, 1), "EUR", Decimal("0.9"))], "date date, currency string, rate decimal(10,5)")
    rows = [line("o1", "0", D(2019, 1, 1), qty=None), line("o2", "0", D(2019, 1, 1), price=None)]
    lines = spark.createDataFrame(rows, LINE_SCHEMA).withColumn("currency", F.lit("EUR"))
    found = currency.currency_revenue(currency.local_currency_lines(lines, rates)).collect()
    assert [(r["lines"], r["unconverted_lines"]) for r in found] == [(2, 1)]
