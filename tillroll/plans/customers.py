"""Customer analyses: purchase frequency, channels, first-touch attribution, cohorts.

Customers are skewed: a few buy very often. Distinct counts per customer are
therefore taken in two steps, a ``distinct`` over the full tuple (spread over all
tasks by every column) followed by a count per customer that Spark pre-aggregates
in each task, so a heavy buyer never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import measures as M
from tillroll.functions.calendar import year_start
from tillroll.operators.firsts import pack_day_flag, unpack_day, unpack_flag
from tillroll.operators.keys import gathered
from tillroll.operators.windows import with_share
from tillroll.plans.lines import with_measures
from tillroll.plans.star_schema_sql import star_sql
from tillroll.session import checkpoint_root


def customer_year_orders(lines: DataFrame) -> DataFrame:
    """Distinct orders ``n`` per ``(year, customer_key)``; a NULL key is one customer.

    ``dated`` counts an order once for each of its order dates.
    """
    order = ["year", "customer_key", "order_number"]
    dates = gathered(with_measures(lines).select(*order, "order_date"), order).distinct()
    per_order = dates.groupBy(*order).agg(F.count(F.lit(1)).alias("dates"))
    return per_order.groupBy("year", "customer_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("dates").alias("dated"))


def purchase_frequency(lines: DataFrame, per_customer: DataFrame | None = None) -> DataFrame:
    """Orders, customers and orders per customer for each year.

    An order is a distinct ``(order_date, customer_key, order_number)``; a NULL
    customer key counts as a value for orders but not as a customer. ``per_customer``
    is the output of :func:`customer_year_orders`, if it is known.
    """
    per_customer = customer_year_orders(lines) if per_customer is None else per_customer
    per_year = per_customer.groupBy("year").agg(
        F.sum("dated").cast("bigint").alias("orders"),
        F.count("customer_key").cast("bigint").alias("customers"),
    )
    return per_year.select(
        "year", "orders", "customers",
        M.ratio(F.col("orders"), F.col("customers")).alias("orders_per_customer"),
    ).orderBy("year")


def customer_frequency_bands(lines: DataFrame, bounds: Sequence[int] = (2, 5),
                             per_customer: DataFrame | None = None) -> DataFrame:
    """Customer-years per purchase-count band, their orders and share of the year."""
    per_customer = customer_year_orders(lines) if per_customer is None else per_customer
    banded = per_customer.withColumn("band", M.frequency_band(F.col("n"), bounds))
    per = banded.groupBy("year", "band").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("n").cast("bigint").alias("orders"),
    )
    per = with_share(per, "customers", ["year"], "customer_share")
    return per.orderBy("band", "year").select("year", "band", "customers", "orders", "customer_share")


def customer_channel_count(lines: DataFrame) -> DataFrame:
    """Distinct channels each customer bought through (1 or 2), most first."""
    pairs = with_measures(lines).select("customer_key", "channel").distinct()
    return (
        pairs.groupBy("customer_key").agg(F.count(F.lit(1)).alias("n_channels"))
        .orderBy(F.col("n_channels").desc(), F.col("customer_key").asc_nulls_last())
    )


def first_day_channel_count(lines: DataFrame) -> DataFrame:
    """Channels used on each customer's first purchase day; 2 marks a tie."""
    online = M.is_online(F.col("store_key"))
    days = lines.filter(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.min(F.when(online, F.col("order_date"))).alias("online"),
        F.min(F.when(~online, F.col("order_date"))).alias("physical"))
    tie = F.col("online").eqNullSafe(F.col("physical"))
    first = days.select("customer_key", F.when(tie, 2).otherwise(1).cast("bigint").alias("n_channels"))
    return first.orderBy(F.col("n_channels").desc(), "customer_key")


def customer_first_purchase(lines: DataFrame, online_key: str = M.ONLINE_STORE) -> DataFrame:
    """Each customer's first purchase day and acquisition channel.

    Online wins a same-day tie. One hash aggregation over the packed
    ``(day, channel)`` of each line (see :mod:`tillroll.operators.firsts`).
    """
    flag = F.when(M.is_online(F.col("store_key"), online_key), 0).otherwise(1)
    packed = (
        lines.filter(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(F.min(pack_day_flag(F.col("order_date"), flag)).alias("_first"))
    )
    first_date = unpack_day(F.col("_first"))
    return packed.select(
        "customer_key",
        first_date.alias("first_date"),
        year_start(first_date).alias("first_year"),
        F.when(unpack_flag(F.col("_first")) == 0, F.lit(M.ONLINE)).otherwise(F.lit(M.PHYSICAL))
        .alias("acquisition_channel"),
    )


def _attributed(lines: DataFrame, first: DataFrame | None) -> DataFrame:
    """Lines with whether their customer was won online; ``new`` tells those of the acquisition year.

    Customers are looked up by hash, which saves sorting all lines. Channels are shuffled as flags.
    """
    first = customer_first_purchase(lines) if first is None else first
    measured = with_measures(lines).select(
        "customer_key", "year", "order_number", M.is_online(F.col("store_key")).alias("online"), "revenue")
    won_online = F.col("acquisition_channel") == M.ONLINE
    firsts = first.select("customer_key", "first_year", won_online.alias("won_online")).hint("shuffle_hash")
    return measured.join(firsts, "customer_key", "left").withColumn("new", F.col("year") == F.col("first_year"))


def _cells(attributed: DataFrame) -> DataFrame:
    """Orders and revenue per ``(year, acquisition_channel, sales_channel)``, and those of new customers.

    Revenue is first summed per order inside each cell, so the distinct order
    count is a plain count of those rows.
    """
    cells = ["year", "won_online", "online"]
    per_order = gathered(attributed, [*cells, "order_number"]).groupBy(*cells, "order_number").agg(
        F.sum("revenue").alias("revenue"), F.max("new").alias("new"),
        F.sum(F.when(F.col("new"), F.col("revenue"))).alias("new_revenue"))
    per_cell = per_order.groupBy(*cells).agg(
        F.count(F.lit(1)).alias("orders"),
        M.amount_sum(F.col("revenue")).alias("revenue"),
        F.count_if("new").alias("new_orders"),
        M.amount_sum(F.col("new_revenue")).alias("new_revenue"),
    )

    def channel(flag: str) -> Column:
        return F.when(F.col(flag), M.ONLINE).when(~F.col(flag), M.PHYSICAL)

    return per_cell.withColumns({"acquisition_channel": channel("won_online"), "sales_channel": channel("online")})


def _migration(per_cell: DataFrame) -> DataFrame:
    columns = ["year", "acquisition_channel", "sales_channel", "orders", "revenue"]
    per_cell = with_share(per_cell.select(*columns), "revenue", ["year", "acquisition_channel"], "revenue_share")
    return per_cell.orderBy(F.col("acquisition_channel").asc_nulls_last(), "year", "sales_channel")


def migration_cells(lines: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """The sums behind both channel migrations, from one pass over the lines."""
    return _cells(_attributed(lines, first))


def channel_migration(lines: DataFrame, first: DataFrame | None = None, cells: DataFrame | None = None) -> DataFrame:
    """Orders and revenue by acquisition and sales channel per year, with the revenue
    share within each ``(year, acquisition_channel)``.

    Lines without a customer key get a NULL acquisition channel. ``cells`` is the output
    of :func:`migration_cells`, if it is known.
    """
    return _migration(migration_cells(lines, first) if cells is None else cells)


def new_customer_channel_migration(lines: DataFrame, first: DataFrame | None = None,
                                   cells: DataFrame | None = None) -> DataFrame:
    """Channel migration over each customer's purchases in their acquisition year only."""
    cells = _cells(_attributed(lines, first).filter("new")) if cells is None else cells
    return _migration(cells.filter(F.col("new_orders") > 0).select(
        "year", "acquisition_channel", "sales_channel", F.col("new_orders").alias("orders"),
        F.col("new_revenue").alias("revenue")))


def customer_yearly_summary(lines: DataFrame, bounds: Sequence[int] = (2, 5)) -> DataFrame:
    """Orders, units, revenue, gross profit and frequency band per customer and year."""
    measured = with_measures(lines).filter(F.col("customer_key").isNotNull())
    order = ["customer_key", "year", "order_number"]
    per_order = gathered(measured, order).groupBy(*order).agg(
        F.sum("quantity").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum("gross_profit").alias("gross_profit"),
    )
    per_year = per_order.groupBy("customer_key", "year").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        M.amount_sum(F.col("revenue")).alias("revenue"),
        M.amount_sum(F.col("gross_profit")).alias("gross_profit"),
    )
    return per_year.withColumn("band", M.frequency_band(F.col("orders"), bounds))


def cohort_retention(lines: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """Customers of each acquisition cohort active in each later year.

    A cohort is ``(first_year, acquisition_channel)``; retention is active
    customers over cohort size, 1 in the cohort's own year.
    """
    first = customer_first_purchase(lines) if first is None else first
    active_years = (
        with_measures(lines).filter(F.col("customer_key").isNotNull())
        .select("customer_key", "year").distinct()
    )
    cohort_keys = ["first_year", "acquisition_channel"]
    attributed = active_years.join(first.select("customer_key", *cohort_keys), "customer_key")
    active = (
        attributed.filter(F.col("year") >= F.col("first_year"))
        .groupBy(*cohort_keys, "year").agg(F.count(F.lit(1)).alias("active"))
    )
    sizes = first.groupBy(*cohort_keys).agg(F.count(F.lit(1)).alias("cohort_size"))
    joined = active.join(sizes, cohort_keys)
    return joined.select(
        *cohort_keys, "year", "cohort_size", "active",
        M.ratio(F.col("active"), F.col("cohort_size")).alias("retention"),
    ).orderBy(*cohort_keys, "year")


def customer_lifetime_value(lines: DataFrame, online_key: str = M.ONLINE_STORE) -> DataFrame:
    """What each acquisition cohort has bought over its customers' whole history.

    One row per ``(first_year, acquisition_channel)``: customers, orders, units,
    revenue and gross profit since acquisition, the same per customer, and the
    mean days from a customer's first to last purchase. Lines without a customer
    key are left out. Three aggregations, each pre-aggregated in every task: per
    order, per customer (first touch packed as in :func:`customer_first_purchase`)
    and per cohort, so neither a heavy buyer nor a large cohort lands in one task,
    and no join is needed.
    """
    flag = F.when(M.is_online(F.col("store_key"), online_key), 0).otherwise(1)
    measured = with_measures(lines).filter(F.col("customer_key").isNotNull())
    order = ["customer_key", "order_number"]
    per_order = gathered(measured, order).groupBy(*order).agg(
        F.min(pack_day_flag(F.col("order_date"), flag)).alias("_first"),
        F.max("order_date").alias("_last"),
        F.sum("quantity").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum("gross_profit").alias("gross_profit"),
    )
    per_customer = per_order.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum("gross_profit").alias("gross_profit"),
    )
    first_date = unpack_day(F.col("_first"))
    attributed = per_customer.select(
        year_start(first_date).alias("first_year"),
        F.when(unpack_flag(F.col("_first")) == 0, F.lit(M.ONLINE)).otherwise(F.lit(M.PHYSICAL))
        .alias("acquisition_channel"),
        "orders", "units", "revenue", "gross_profit",
        F.datediff(F.col("_last"), first_date).alias("lifetime_days"),
    )
    cohorts = attributed.groupBy("first_year", "acquisition_channel").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        M.amount_sum(F.col("revenue")).alias("revenue"),
        M.amount_sum(F.col("gross_profit")).alias("gross_profit"),
        F.avg("lifetime_days").alias("mean_lifetime_days"),
    )
    customers = F.col("customers")
    return cohorts.select(
        "first_year", "acquisition_channel", "customers", "orders", "units", "revenue", "gross_profit",
        M.ratio(F.col("orders"), customers).alias("orders_per_customer"),
        M.ratio(F.col("revenue"), customers).alias("revenue_per_customer"),
        M.ratio(F.col("gross_profit"), customers).alias("gross_profit_per_customer"),
        "mean_lifetime_days",
    ).orderBy("first_year", "acquisition_channel")


def customer_segments(lines: DataFrame, as_of: dt.date | None = None,
                      recency_bounds: Sequence[int] = (90, 365),
                      frequency_bounds: Sequence[int] = (2, 5)) -> DataFrame:
    """Customers by how recently and how often they buy: a recency by frequency grid.

    Recency is the days from a customer's last purchase to ``as_of``, by default
    the last purchase day of any identified customer in ``lines``; frequency is
    the customer's distinct orders. Each cell gives its customers, their orders
    and revenue, and its share of all customers' revenue. Lines without a
    customer key are left out. Orders and customers are pre-aggregated in every
    task; the per-customer rows are checkpointed so that finding the default
    reference day does not read the lines again.
    """
    measured = with_measures(lines).filter(F.col("customer_key").isNotNull())
    order = ["customer_key", "order_number"]
    per_order = gathered(measured, order).groupBy(*order).agg(
        F.max("order_date").alias("last_date"),
        F.sum("revenue").alias("revenue"),
    )
    per_customer = per_order.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("orders"),
        F.max("last_date").alias("last_date"),
        F.sum("revenue").alias("revenue"),
    )
    if as_of is None:
        checkpoint_root(lines.sparkSession)
        per_customer = per_customer.checkpoint(eager=True)
        as_of = per_customer.agg(F.max("last_date")).first()[0]
    reference_day = F.lit(as_of).cast("date")
    banded = per_customer.select(
        M.recency_band(F.datediff(reference_day, F.col("last_date")), recency_bounds).alias("recency_band"),
        M.frequency_band(F.col("orders"), frequency_bounds).alias("frequency_band"),
        "orders", "revenue",
    )
    grid = banded.groupBy("recency_band", "frequency_band").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("orders").cast("bigint").alias("orders"),
        M.amount_sum(F.col("revenue")).alias("revenue"),
    )
    grid = with_share(grid, "revenue", [], "revenue_share")
    return grid.select("recency_band", "frequency_band", "customers", "orders", "revenue",
                       "revenue_share").orderBy("recency_band", "frequency_band")


def repeat_purchase_gap(lines: DataFrame) -> DataFrame:
    """Days between a customer's consecutive purchase days, per year of the later day.

    The window is partitioned by customer over distinct purchase days, so a
    customer's partition is bounded by the calendar, not by how often they buy.
    """
    days = lines.filter(F.col("customer_key").isNotNull()).select("customer_key", "order_date").distinct()
    previous = F.lag("order_date").over(Window.partitionBy("customer_key").orderBy("order_date"))
    gaps = days.select("order_date", F.datediff(F.col("order_date"), previous).alias("gap")).filter(
        F.col("gap").isNotNull())
    per_year = gaps.groupBy(year_start(F.col("order_date")).alias("year")).agg(
        F.count(F.lit(1)).alias("repeats"),
        F.min("gap").cast("int").alias("min_gap"),
        F.max("gap").cast("int").alias("max_gap"),
        F.sum("gap").alias("_sum"),
    )
    return per_year.select(
        "year", "repeats", "min_gap", "max_gap",
        M.ratio(F.col("_sum"), F.col("repeats")).alias("avg_gap"),
    ).orderBy("year")


def customer_country_revenue(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, orders and revenue per home continent, country, channel and year.

    Lines are summed per ``(customer, channel, year, order)``, and buyers made distinct,
    before they meet the customer table, which shrinks the joins.
    """
    measured = with_measures(lines)
    order = ["customer_key", "channel", "year", "order_number"]
    per_order = gathered(measured, order).groupBy(*order).agg(F.sum("revenue").alias("revenue"))
    homes = customers.select("customer_key", "continent", "country")
    located = per_order.join(homes, "customer_key", "left")
    group = ["continent", "country", "channel", "year"]
    orders = gathered(located, [*group, "order_number"]).groupBy(*group, "order_number").agg(
        F.sum("revenue").alias("revenue")).groupBy(*group).agg(F.count(F.lit(1)).alias("orders"), M.amount_sum(F.col("revenue")).alias("revenue"))
    buyers = measured.select("customer_key", "channel", "year").distinct().join(
        homes, "customer_key", "left").groupBy(*group).agg(F.count("customer_key").alias("customers"))
    condition = [orders[c].eqNullSafe(buyers[c]) for c in group]
    joined = orders.join(buyers, condition, "inner")
    return joined.select(*[orders[c] for c in group], buyers["customers"].cast("bigint").alias("customers"),
                         orders["orders"], orders["revenue"])


# Reference SQL (DuckDB).
_FIRST_PURCHASE = """
first_day AS (
    SELECT customer_key, min(order_date) AS first_date FROM measured
    WHERE customer_key IS NOT NULL GROUP BY customer_key
),
first_purchase AS (
    SELECT f.customer_key, f.first_date, CAST(date_trunc('year', f.first_date) AS DATE) AS first_year,
           CASE WHEN bool_or(m.channel = 'online') THEN 'online' ELSE 'physical' END AS acquisition_channel
    FROM first_day f JOIN measured m ON m.customer_key = f.customer_key AND m.order_date = f.first_date
    GROUP BY f.customer_key, f.first_date
)"""

PURCHASE_FREQUENCY_SQL = star_sql("""
orders AS (SELECT DISTINCT year, order_date, customer_key, order_number FROM measured)
SELECT year, count(*) AS orders, count(DISTINCT customer_key) AS customers,
       CAST(count(*) AS DOUBLE) / NULLIF(CAST(count(DISTINCT customer_key) AS DOUBLE), 0) AS orders_per_customer
FROM orders GROUP BY year
""")

CUSTOMER_FREQUENCY_BANDS_SQL = star_sql("""
customer_years AS (
    SELECT year, customer_key, count(DISTINCT order_number) AS n FROM measured GROUP BY year, customer_key
),
banded AS (
    SELECT year, n, CASE WHEN n <= 2 THEN '1-2' WHEN n <= 5 THEN '3-5' ELSE '6+' END AS band FROM customer_years
),
counted AS (SELECT year, band, count(*) AS customers, CAST(sum(n) AS BIGINT) AS orders FROM banded GROUP BY year, band)
SELECT year, band, customers, orders,
       CAST(customers AS DOUBLE) / CAST(sum(customers) OVER (PARTITION BY year) AS DOUBLE) AS customer_share
FROM counted
""")

CUSTOMER_CHANNEL_COUNT_SQL = star_sql("""
SELECT customer_key, count(DISTINCT channel) AS n_channels FROM measured GROUP BY customer_key
""")

FIRST_DAY_CHANNEL_COUNT_SQL = star_sql(_FIRST_PURCHASE + """
SELECT f.customer_key, count(DISTINCT m.channel) AS n_channels
FROM first_day f JOIN measured m ON m.customer_key = f.customer_key AND m.order_date = f.first_date
GROUP BY f.customer_key
""")

CUSTOMER_FIRST_PURCHASE_SQL = star_sql(_FIRST_PURCHASE + """
SELECT customer_key, first_date, first_year, acquisition_channel FROM first_purchase
""")

_MIGRATION = """,
cells AS (
    SELECT year, acquisition_channel, sales_channel, count(DISTINCT order_number) AS orders,
           CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue
    FROM attributed GROUP BY year, acquisition_channel, sales_channel
)
SELECT year, acquisition_channel, sales_channel, orders, revenue,
       CAST(revenue AS DOUBLE)
           / NULLIF(CAST(sum(revenue) OVER (PARTITION BY year, acquisition_channel) AS DOUBLE), 0) AS revenue_share
FROM cells
"""

CHANNEL_MIGRATION_SQL = star_sql(_FIRST_PURCHASE + """,
attributed AS (
    SELECT m.year, f.acquisition_channel, m.channel AS sales_channel, m.order_number, m.revenue
    FROM measured m LEFT JOIN first_purchase f ON f.customer_key = m.customer_key
)""" + _MIGRATION)

NEW_CUSTOMER_CHANNEL_MIGRATION_SQL = star_sql(_FIRST_PURCHASE + """,
attributed AS (
    SELECT m.year, f.acquisition_channel, m.channel AS sales_channel, m.order_number, m.revenue
    FROM measured m JOIN first_purchase f ON f.customer_key = m.customer_key AND f.first_year = m.year
)""" + _MIGRATION)

CUSTOMER_YEARLY_SUMMARY_SQL = star_sql("""
per_year AS (
    SELECT customer_key, year, count(DISTINCT order_number) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
           CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue, CAST(sum(gross_profit) AS DECIMAL(38,3)) AS gross_profit
    FROM measured WHERE customer_key IS NOT NULL GROUP BY customer_key, year
)
SELECT *, CASE WHEN orders <= 2 THEN '1-2' WHEN orders <= 5 THEN '3-5' ELSE '6+' END AS band FROM per_year
""")

COHORT_RETENTION_SQL = star_sql(_FIRST_PURCHASE + """,
active AS (
    SELECT f.first_year, f.acquisition_channel, m.year, count(DISTINCT m.customer_key) AS active
    FROM measured m JOIN first_purchase f ON f.customer_key = m.customer_key
    WHERE m.year >= f.first_year
    GROUP BY f.first_year, f.acquisition_channel, m.year
),
sizes AS (
    SELECT first_year, acquisition_channel, count(*) AS cohort_size FROM first_purchase
    GROUP BY first_year, acquisition_channel
)
SELECT a.first_year, a.acquisition_channel, a.year, s.cohort_size, a.active,
       CAST(a.active AS DOUBLE) / CAST(s.cohort_size AS DOUBLE) AS retention
FROM active a JOIN sizes s ON s.first_year = a.first_year AND s.acquisition_channel = a.acquisition_channel
""")

REPEAT_PURCHASE_GAP_SQL = star_sql("""
days AS (SELECT DISTINCT customer_key, order_date FROM lines WHERE customer_key IS NOT NULL),
gaps AS (
    SELECT order_date, order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS gap
    FROM days
)
SELECT CAST(date_trunc('year', order_date) AS DATE) AS year, count(*) AS repeats,
       CAST(min(gap) AS INTEGER) AS min_gap, CAST(max(gap) AS INTEGER) AS max_gap,
       CAST(sum(gap) AS DOUBLE) / count(*) AS avg_gap
FROM gaps WHERE gap IS NOT NULL GROUP BY ALL
""")

CUSTOMER_COUNTRY_REVENUE_SQL = star_sql("""
SELECT c.continent, c.country, m.channel, m.year, count(DISTINCT m.customer_key) AS customers,
       count(DISTINCT m.order_number) AS orders, CAST(sum(m.revenue) AS DECIMAL(38,3)) AS revenue
FROM measured m LEFT JOIN customers c ON c.customer_key = m.customer_key
GROUP BY c.continent, c.country, m.channel, m.year
""")

CUSTOMER_LIFETIME_VALUE_SQL = star_sql(_FIRST_PURCHASE + """,
per_customer AS (
    SELECT customer_key, count(DISTINCT order_number) AS orders, sum(quantity) AS units,
           sum(revenue) AS revenue, sum(gross_profit) AS gross_profit, max(order_date) AS last_date
    FROM measured WHERE customer_key IS NOT NULL GROUP BY customer_key
),
cohorts AS (
    SELECT f.first_year, f.acquisition_channel, count(*) AS customers, CAST(sum(c.orders) AS BIGINT) AS orders,
           CAST(sum(c.units) AS BIGINT) AS units, CAST(sum(c.revenue) AS DECIMAL(38,3)) AS revenue,
           CAST(sum(c.gross_profit) AS DECIMAL(38,3)) AS gross_profit,
           avg(c.last_date - f.first_date) AS mean_lifetime_days
    FROM per_customer c JOIN first_purchase f ON f.customer_key = c.customer_key
    GROUP BY f.first_year, f.acquisition_channel
)
SELECT first_year, acquisition_channel, customers, orders, units, revenue, gross_profit,
       CAST(orders AS DOUBLE) / CAST(customers AS DOUBLE) AS orders_per_customer,
       CAST(revenue AS DOUBLE) / CAST(customers AS DOUBLE) AS revenue_per_customer,
       CAST(gross_profit AS DOUBLE) / CAST(customers AS DOUBLE) AS gross_profit_per_customer,
       mean_lifetime_days
FROM cohorts
""")

CUSTOMER_SEGMENTS_SQL = star_sql("""
per_customer AS (
    SELECT customer_key, count(DISTINCT order_number) AS orders, max(order_date) AS last_date,
           sum(revenue) AS revenue
    FROM measured WHERE customer_key IS NOT NULL GROUP BY customer_key
),
reference_day AS (SELECT max(last_date) AS day FROM per_customer),
banded AS (
    SELECT CASE WHEN r.day - c.last_date <= 90 THEN '0-90'
                WHEN r.day - c.last_date <= 365 THEN '91-365' ELSE '366+' END AS recency_band,
           CASE WHEN c.orders <= 2 THEN '1-2' WHEN c.orders <= 5 THEN '3-5' ELSE '6+' END AS frequency_band,
           c.orders, c.revenue
    FROM per_customer c, reference_day r
),
grid AS (
    SELECT recency_band, frequency_band, count(*) AS customers, CAST(sum(orders) AS BIGINT) AS orders,
           CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue
    FROM banded GROUP BY recency_band, frequency_band
)
SELECT recency_band, frequency_band, customers, orders, revenue,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(sum(revenue) OVER () AS DOUBLE), 0) AS revenue_share
FROM grid
""")
