"""What large tables send through a shuffle."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from support import below_shuffle, plan

from tillroll.operators import keys
from tillroll.operators.keys import gathered, repeated_hashes
from tillroll.plans import customers, delivery, loading, quality, returning, sales
from tillroll.sources.day_table import replace_days
from tillroll.sources.schemas import ORDER_LINES, PRODUCT, SHOPPERS, SHOPS
from tillroll.streaming.keyed_sales import keyed_tables

DAY = dt.date(2019, 5, 1)


@pytest.fixture
def lines(spark):
    rows = [("1", "0", DAY, None, "7", "3", "5", 2, "USD"), ("1", "1", DAY, None, "7", "3", "6", 1, "USD"),
            ("2", "0", DAY, None, None, "0", "9", 1, "USD")]
    return spark.createDataFrame(rows, ORDER_LINES).selectExpr(
        "*", "cast(1 as decimal(10,3)) AS unit_cost_usd", "cast(3 as decimal(10,3)) AS unit_price_usd")


@pytest.fixture
def no_small_tables(spark):
    """Joins treat every table as too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("job, key", [
    (sales.order_headers, "order_number"), (sales.basket_size, "order_number"),
    (customers.customer_yearly_summary, "customer_key"), (customers.customer_lifetime_value, "customer_key"),
    (lambda lines: customers.customer_segments(lines, DAY), "customer_key"),
    (lambda lines: returning.customer_features(lines, dt.date(2020, 1, 1)), "customer_key"),
])
def test_lines_are_summed_per_order_only_after_their_shuffle(lines, job, key):
    assert "Aggregate" not in below_shuffle(job(lines), key)


def test_orders_are_summed_per_channel_only_after_their_shuffle(lines):
    first = customers.customer_first_purchase(lines).checkpoint()
    for job in (customers.channel_migration, customers.new_customer_channel_migration):
        assert "Aggregate" not in below_shuffle(job(lines, first), "year")


def test_buyers_are_counted_without_their_orders(lines, spark):
    homes = spark.createDataFrame([("7", None, None, None, None, None, None, "A", "B", None)], SHOPPERS)
    found = customers.customer_country_revenue(lines, homes)
    assert plan(found).count("sum(") and "order_number" not in below_shuffle(found, "customer_key")
    assert sorted((r.country or "", r.customers, r.orders) for r in found.collect()) == [("", 0, 1), ("A", 1, 1)]


def test_customers_are_joined_while_lines_are_narrow(lines, spark, no_small_tables):
    found = sales.sales_with_dimensions(lines, *(spark.createDataFrame([], s) for s in (SHOPS, PRODUCT, SHOPPERS)))
    assert re.findall(r"SortMergeJoin \[(\w+)#", found._jdf.queryExecution().sparkPlan().toString())[-1] == "customer_key"


def test_lines_are_not_shuffled_to_find_orphans(lines, spark, no_small_tables):
    shops = spark.createDataFrame([("3", "A", "B", "1", DAY), ("0", "A", "B", "1", DAY)], SHOPS)
    products = spark.createDataFrame([(k, *[None] * 9) for k in "56"], "product_key string, " + ", ".join(
        f"c{i} string" for i in range(9)))
    shoppers = spark.createDataFrame([("7", *[None] * 9)], SHOPPERS)
    found = quality.check_orphans(lines, shops, products, shoppers)
    assert "hashpartitioning" not in plan(found)
    assert [(r.order_number, r.missing_store, r.missing_product, r.missing_customer) for r in found.collect()] == [
        ("2", False, True, True)]


def test_only_repeated_keys_are_compared_as_whole_rows(lines):
    assert quality.check_duplicate_keys(lines).count() == 0
    found = quality.check_duplicate_keys(lines.union(lines.limit(1)))
    assert "BroadcastHashJoin" in plan(found)
    assert [tuple(r) for r in found.collect()] == [("1", "0", 2, 1)]


def test_sales_and_quarantine_look_up_repeated_keys_once(lines, monkeypatch):
    looked_up = []
    monkeypatch.setattr(keys, "repeated_hashes", lambda codes: looked_up.append(codes.count()) or repeated_hashes(codes))
    arrived = lines.select(*ORDER_LINES.fieldNames()).selectExpr("*", "1L AS n_rows", "0L AS batch_id")
    kept, left_out = keyed_tables(arrived)
    assert (kept.count(), left_out.count(), looked_up) == (3, 0, [3, 0])


def test_gathered_rows_fill_all_partitions(spark):
    parts = gathered(spark.range(1000), ["id"]).select(F.spark_partition_id()).distinct()
    assert parts.count() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_large_tables_are_gathered_in_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(keys, "ROWS_PER_PARTITION", 10)
    found = repeated_hashes(spark.range(1000).selectExpr("id % 999 AS _code"))
    assert re.search(r"hashpartitioning\(_code#\w+, 100\)", plan(found))
    assert [r._code for r in found.collect()] == [0]


def test_whole_table_is_sorted_by_day_in_all_partitions(spark):
    days = spark.range(1000).selectExpr("date_add(date'2019-01-01', cast(id as int)) AS order_date")
    replace_days(days, None, "days_parts", "sales")
    files = spark.table("days_parts.sales_parts").select(F.input_file_name()).distinct().count()
    assert files == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_only_customers_of_repeated_keys_are_compared_to_load_them(spark, monkeypatch, no_small_tables):
    rows = [(k, *[None] * 9) for k in ("1", "2", "2", None)]
    plans = []
    monkeypatch.setattr(loading, "replace_table", lambda df, *names: plans.append(plan(df)) or df)
    assert loading.load_customers(spark, spark.createDataFrame(rows, SHOPPERS)) == loading.LoadResult("customer", 4, 1, 3)
    assert loading.load_customers(spark, spark.createDataFrame(rows[:2], SHOPPERS)) == loading.LoadResult("customer", 2, 2, 0)
    assert "BroadcastHashJoin [_code" in plans[0]


def test_first_day_channels_take_one_shuffle_by_customer(lines):
    found = customers.first_day_channel_count(lines)
    assert plan(found).count("Exchange hashpartitioning") == 1
    assert [tuple(r) for r in found.collect()] == [("7", 1)]


def test_shared_sums_give_the_same_answers(lines):
    orders, cells = customers.customer_year_orders(lines), customers.migration_cells(lines)
    for job, shared in ((customers.purchase_frequency, {"per_customer": orders}),
                        (customers.customer_frequency_bands, {"per_customer": orders}),
                        (customers.channel_migration, {"cells": cells}),
                        (customers.new_customer_channel_migration, {"cells": cells})):
        assert job(lines, **shared).collect() == job(lines).collect() != []


def test_lines_are_not_sorted_to_look_up_customers(lines, no_small_tables):
    first = customers.customer_first_purchase(lines).checkpoint()
    for found in (customers.channel_migration(lines, first), customers.new_customer_channel_migration(lines, first),
                  delivery.lead_time_retention(lines, first)):
        assert "ShuffledHashJoin" in plan(found) and "SortMergeJoin" not in plan(found)
