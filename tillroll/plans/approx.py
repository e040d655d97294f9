"""Approximate answers for dashboards over large data, each with a stated error bound.

* distinct customers: Theta sketches, exact below the sketch size and within a
  few percent above it, merged across tasks like any aggregate;
* quantiles: ``percentile_approx`` whose rank error is at most one over its
  accuracy;
* top products: a bounded-memory frequent-items summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.heavy_hitters import frequent_items
from tillroll.plans.delivery import online_orders
from tillroll.plans.lines import with_measures
from tillroll.sources.schemas import AMOUNT

# log2 of the Theta sketch size: 4096 entries keep counts below 4096 exact, and
# the relative standard error above that near 1/sqrt(4096), about 1.6%.
THETA_LG_ENTRIES = 12
QUANTILE_ACCURACY = 10_000


def approx_customers_per_year(lines: DataFrame, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Estimated distinct non-NULL customers per year and channel.

    A sketch ignores empty text, so every key gets a letter in front.
    """
    measured = with_measures(lines)
    sketches = measured.groupBy("year", "channel").agg(
        F.theta_sketch_agg(F.concat(F.lit("k"), "customer_key"), lg_entries).alias("_sketch"))
    return sketches.select(
        "year", "channel", F.round(F.theta_sketch_estimate("_sketch")).cast("bigint").alias("customers"))


def approx_lead_time_quantiles(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of online delivery days per year."""
    orders = online_orders(lines).filter(F.col("days").isNotNull())
    per_year = orders.groupBy(F.trunc("order_date", "year").alias("year")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("days", [0.5, 0.9], accuracy).alias("_q"),
    )
    return per_year.select(
        "year", "orders",
        F.col("_q")[0].cast("int").alias("p50_days"),
        F.col("_q")[1].cast("int").alias("p90_days"),
    ).orderBy("year")


def approx_order_value_quantiles(headers: DataFrame,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of order revenue per year and channel.

    ``headers`` is the output of :func:`tillroll.plans.sales.order_headers`.
    """
    priced = headers.filter(F.col("revenue").isNotNull())
    per_group = priced.groupBy(F.trunc("order_date", "year").alias("year"), "channel").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("revenue", [0.5, 0.9], accuracy).alias("_q"),
    )
    return per_group.select(
        "year", "channel", "orders",
        F.col("_q")[0].cast(AMOUNT).alias("p50_revenue"),
        F.col("_q")[1].cast(AMOUNT).alias("p90_revenue"),
    )


def approx_top_products(lines: DataFrame, share: float = 0.005, error: float = 0.001) -> DataFrame:
    """Products selling at least ``share`` of all units, found with bounded memory."""
    found = frequent_items(lines.select("product_key", "quantity"), "product_key", "quantity",
                           share, error)
    return found.select("product_key", F.col("est").alias("est_units"))
