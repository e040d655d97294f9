"""Delivery lead times of online orders.

An online order is a distinct ``(order_number, order_date, delivery_date)`` among
online lines, so an order delivered on two dates counts twice. Days are the
difference from order to delivery, NULL without a delivery date, and may be
negative when the data says the goods arrived before the order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import measures as M
from tillroll.functions.calendar import days_between, year_start
from tillroll.operators.windows import with_growth, with_share
from tillroll.plans.star_schema_sql import star_sql


def online_orders(lines: DataFrame, online_key: str = M.ONLINE_STORE) -> DataFrame:
    """Distinct online orders with ``days`` to delivery."""
    orders = (
        lines.filter(F.col("store_key") == F.lit(online_key))
        .select("order_number", "order_date", "delivery_date")
        .distinct()
    )
    return orders.withColumn("days", days_between(F.col("order_date"), F.col("delivery_date")))


def lead_time_summary(lines: DataFrame, online_key: str = M.ONLINE_STORE) -> DataFrame:
    """Max, truncated mean and min delivery days per year label and a ``Total`` row.

    ``cube`` produces the per-year rows and the grand total in one aggregation; the
    total row is told apart by ``grouping``, not by a NULL year. The mean is the
    integer sum divided by the count, truncated toward zero.
    """
    orders = online_orders(lines, online_key).withColumn(
        "year_label", F.date_format("order_date", "yyyy"))
    cubed = orders.cube("year_label").agg(
        F.grouping("year_label").alias("_total"),
        F.max("days").alias("max_days"),
        F.sum("days").alias("_sum"),
        F.count("days").alias("_n"),
        F.min("days").alias("min_days"),
    )
    mean = F.when(F.col("_n") > 0, F.expr("_sum div _n"))
    return cubed.select(
        F.when(F.col("_total") == 1, F.lit("Total")).otherwise(F.col("year_label")).alias("year_label"),
        F.col("max_days").cast("int").alias("max_days"),
        mean.cast("bigint").alias("avg_days"),
        F.col("min_days").cast("int").alias("min_days"),
    ).orderBy("year_label")


def lead_time_bands(lines: DataFrame, bounds: Sequence[int] = (4, 10),
                    online_key: str = M.ONLINE_STORE) -> DataFrame:
    """Online orders per delivery band and year, growth within the band, share in the year."""
    orders = online_orders(lines, online_key)
    banded = orders.select(
        year_start(F.col("order_date")).alias("year"),
        M.lead_time_band(F.col("days"), bounds).alias("band"),
    )
    per = banded.groupBy("year", "band").agg(F.count(F.lit(1)).alias("orders"))
    per = with_growth(per, "orders", "year", ["band"], name="orders_growth")
    per = with_share(per, "orders", ["year"], "year_share")
    return per.orderBy("band", "year").select("year", "band", "orders", "orders_growth", "year_share")


def lead_time_retention(lines: DataFrame, first_purchases: DataFrame, bounds: Sequence[int] = (4, 10),
                        days: int = 365) -> DataFrame:
    """Whether customers won online come back within ``days``, by how long their first order took.

    The wait is the longest delivery time of the first day's online lines; customers without
    any fall in the last band. Customers whose ``days`` are not over when the data ends are
    left out, so that recent ones don't look lost. Customers are looked up by hash, which saves
    sorting all lines.
    """
    last = lines.agg(F.max("order_date")).first()[0]
    won = first_purchases.filter(
        (F.col("acquisition_channel") == M.ONLINE)
        & (F.date_add("first_date", days) <= F.lit(last).cast("date"))).select("customer_key", "first_date", "first_year")
    after = F.datediff("order_date", "first_date")
    first_online = (after == 0) & M.is_online(F.col("store_key"))
    per_customer = lines.join(won.hint("shuffle_hash"), "customer_key").groupBy("customer_key", "first_year").agg(
        F.max(F.when(first_online, days_between(F.col("order_date"), F.col("delivery_date")))).alias("wait"),
        F.max(after.between(1, days).cast("int")).alias("returned"),
    )
    per = per_customer.groupBy("first_year", M.lead_time_band(F.col("wait"), bounds).alias("band")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("returned").cast("bigint").alias("returned"))
    return per.withColumn("return_share", M.ratio(F.col("returned"), F.col("customers")))


# Reference SQL (DuckDB).
_ONLINE_ORDERS = """
online_orders AS (
    SELECT DISTINCT order_number, order_date, delivery_date FROM lines WHERE store_key = '0'
),
order_days AS (
    SELECT order_date, delivery_date - order_date AS days FROM online_orders
)"""

LEAD_TIME_SUMMARY_SQL = star_sql(_ONLINE_ORDERS + """
SELECT strftime(order_date, '%Y') AS year_label, CAST(max(days) AS INTEGER) AS max_days,
       CASE WHEN count(days) > 0 THEN CAST(sum(days) // count(days) AS BIGINT) END AS avg_days,
       CAST(min(days) AS INTEGER) AS min_days
FROM order_days GROUP BY strftime(order_date, '%Y')
UNION ALL
SELECT 'Total', CAST(max(days) AS INTEGER),
       CASE WHEN count(days) > 0 THEN CAST(sum(days) // count(days) AS BIGINT) END,
       CAST(min(days) AS INTEGER)
FROM order_days HAVING count(*) > 0
""")

LEAD_TIME_BANDS_SQL = star_sql(_ONLINE_ORDERS + """,
banded AS (
    SELECT CAST(date_trunc('year', order_date) AS DATE) AS year,
           CASE WHEN days < 4 THEN 'A' WHEN days < 10 THEN 'B' ELSE 'C' END AS band
    FROM order_days
),
counted AS (SELECT year, band, count(*) AS orders FROM banded GROUP BY year, band)
SELECT year, band, orders,
       CAST(orders - lag(orders) OVER (PARTITION BY band ORDER BY year) AS DOUBLE)
           / NULLIF(CAST(lag(orders) OVER (PARTITION BY band ORDER BY year) AS DOUBLE), 0) AS orders_growth,
       CAST(orders AS DOUBLE) / CAST(sum(orders) OVER (PARTITION BY year) AS DOUBLE) AS year_share
FROM counted
""")
LEAD_TIME_RETENTION_SQL = star_sql("""
firsts AS (SELECT customer_key, min(order_date) AS first_date FROM lines WHERE customer_key IS NOT NULL GROUP BY 1),
waits AS (
    SELECT f.customer_key, f.first_date,
           max(l.delivery_date - l.order_date) FILTER (l.store_key = '0' AND l.order_date = f.first_date) AS wait,
           bool_or(l.store_key = '0' AND l.order_date = f.first_date) AS won_online,
           bool_or(l.order_date > f.first_date AND l.order_date <= f.first_date + 365) AS returned
    FROM firsts f JOIN lines l ON l.customer_key = f.customer_key
    GROUP BY 1, 2
)
SELECT CAST(date_trunc('year', first_date) AS DATE) AS first_year,
       CASE WHEN wait < 4 THEN 'A' WHEN wait < 10 THEN 'B' ELSE 'C' END AS band,
       count(*) AS customers, count(*) FILTER (returned) AS returned,
       count(*) FILTER (returned) / count(*) AS return_share
FROM waits
WHERE won_online AND first_date + 365 <= (SELECT max(order_date) FROM lines)
GROUP BY 1, 2
""")
