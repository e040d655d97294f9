"""Results that streams keep up to date as order lines arrive.

* daily revenue per channel: every micro-batch writes how it changes the lines, units
  and revenue of each day and channel, so late lines update their day and no day is
  ever closed;
* first purchase per customer: every micro-batch writes how it changes the number of
  lines per customer, purchase day and channel, and the first day with a line left
  gives the first date and acquisition channel;
* data-quality counters: every micro-batch writes its row-level faults.

Readers add up what the micro-batches wrote. Each writes under its batch id, so one
replayed after a failure replaces its own output and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import measures as M
from tillroll.functions.calendar import outside_year
from tillroll.operators.firsts import pack_day_flag, unpack_day, unpack_flag
from tillroll.operators.keys import all_present
from tillroll.plans.lines import EXCLUDE_YEAR
from tillroll.plans.loading import ORDER_NUMBER_LENGTH
from tillroll.plans.quality import online_undelivered, physical_delivered
from tillroll.sources.schemas import AMOUNT, SALES_KEY


def analysed(signed: DataFrame, exclude_year: int | None = EXCLUDE_YEAR) -> DataFrame:
    """The signed lines that analyses use: dated, and outside the partial year."""
    return signed.filter(F.col("order_date").isNotNull() & outside_year(F.col("order_date"), exclude_year))


# ---------------------------------------------------------------- daily revenue

DAILY_CHANGES = (
    "order_date date, channel string, lines bigint, units bigint, priced_lines bigint, revenue decimal(38,3), batch_id bigint")


def daily_revenue_changes(signed: DataFrame, products: DataFrame) -> DataFrame:
    """Net lines, units, priced lines and revenue per day and channel."""
    prices = products.select("product_key", "unit_price_usd")
    lines = signed.join(prices, "product_key", "left")
    sign = F.col("sign")
    revenue = M.revenue(F.col("quantity"), F.col("unit_price_usd"))
    return lines.groupBy("order_date", M.channel(F.col("store_key")).alias("channel")).agg(
        F.sum(sign).alias("lines"),
        F.sum(sign * F.col("quantity")).alias("units"),
        F.sum(F.when(revenue.isNotNull(), sign).otherwise(0)).alias("priced_lines"),
        F.sum(sign * F.coalesce(revenue, F.lit(0))).cast(AMOUNT).alias("revenue"),
    )


def daily_revenue_result(changes: DataFrame) -> DataFrame:
    """Days and channels that still hold lines; revenue NULL without a priced line."""
    totals = changes.groupBy("order_date", "channel").agg(
        *[F.sum(c).alias(c) for c in ("lines", "units", "priced_lines", "revenue")])
    return totals.filter(F.col("lines") > 0).select(
        "order_date", "channel", "lines", "units",
        F.when(F.col("priced_lines") > 0, F.col("revenue")).cast(AMOUNT).alias("revenue"),
    )


# ---------------------------------------------------------------- first purchase

PURCHASE_CHANGES = (
    "customer_key string, order_date date, is_online boolean, lines bigint, batch_id bigint")


def purchase_day_changes(signed: DataFrame) -> DataFrame:
    """Net lines per customer, day and channel."""
    lines = signed.filter(F.col("customer_key").isNotNull())
    return lines.groupBy("customer_key", "order_date", M.is_online(F.col("store_key")).alias("is_online")).agg(
        F.sum("sign").alias("lines")).filter(F.col("lines") != 0)


def first_purchase_result(changes: DataFrame) -> DataFrame:
    """Each customer's first day with a line left; an online line on it makes the channel online."""
    current = changes.groupBy("customer_key", "order_date", "is_online").agg(F.sum("lines").alias("lines"))
    packed = pack_day_flag(F.col("order_date"), F.when(F.col("is_online"), 0).otherwise(1))
    first = current.filter(F.col("lines") > 0).groupBy("customer_key").agg(F.min(packed).alias("v"))
    day = unpack_day(F.col("v"))
    return first.select(
        "customer_key", day.alias("first_date"), F.trunc(day, "year").alias("first_year"),
        F.when(unpack_flag(F.col("v")) == 1, M.PHYSICAL).otherwise(M.ONLINE).alias("acquisition_channel"),
    )


# ---------------------------------------------------------------- quality counters

ROW_CHECKS = ("check_null_keys", "check_order_number_length", "check_orphans",
              "check_online_undelivered", "check_physical_delivered")


FAULT_COUNTS = ", ".join(f"{c} bigint" for c in (*ROW_CHECKS, "batch_id"))


def row_fault_counts(lines: DataFrame, shops: DataFrame, product_feed: DataFrame,
                     shoppers: DataFrame) -> DataFrame:
    """One row with the number of row-level faults in ``lines``.

    Lines are counted per store, product and customer before their keys are looked up.
    """
    keys = {"store_key": shops, "product_key": product_feed, "customer_key": shoppers}
    checks = {
        "check_null_keys": ~all_present(SALES_KEY),
        "check_order_number_length": F.length("order_number") > ORDER_NUMBER_LENGTH,
        "check_online_undelivered": online_undelivered(),
        "check_physical_delivered": physical_delivered(),
    }
    counts = lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"), *[F.count(F.when(test, 1)).alias(name) for name, test in checks.items()])
    orphan = F.lit(False)
    for column, table in keys.items():
        known = table.select(column).filter(F.col(column).isNotNull()).distinct().withColumn(f"_{column}", F.lit(True))
        counts = counts.join(known, column, "left")
        orphan = orphan | F.col(f"_{column}").isNull()
    faults = {name: F.col(name) for name in checks} | {"check_orphans": F.when(orphan, F.col("lines"))}
    return counts.agg(*[F.coalesce(F.sum(faults[name]), F.lit(0)).alias(name) for name in ROW_CHECKS])


def quality_counters_result(fault_counts: DataFrame, arrived: DataFrame) -> DataFrame:
    """Six counters: the row-level ones and keys seen on more than one row."""
    totals = fault_counts.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ROW_CHECKS])
    stacked = totals.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(name).cast("bigint").alias("offending_rows"))
        for name in ROW_CHECKS
    ])).alias("c")).select("c.*")
    seen = arrived.filter(all_present(SALES_KEY)).groupBy(*SALES_KEY).agg(F.sum("n_rows").alias("n_rows"))
    repeats = seen.agg(F.count(F.when(F.col("n_rows") > 1, 1)).cast("bigint").alias("offending_rows"))
    return stacked.unionByName(repeats.select(F.lit("check_duplicate_keys").alias("check_name"), "offending_rows"))
