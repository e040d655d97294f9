"""Revenue over time: yearly performance, channel mix, daily and monthly series.

Every function takes the analysed lines (see :mod:`tillroll.plans.lines`) and
aggregates first; windows for growth and shares then run on the few aggregated
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import measures as M
from tillroll.functions.calendar import month_start
from tillroll.functions.text import money_text, percent_text
from tillroll.operators.keys import gathered
from tillroll.operators.windows import with_growth, with_share
from tillroll.plans.lines import with_measures
from tillroll.plans.star_schema_sql import star_sql


def annual_performance(lines: DataFrame) -> DataFrame:
    """Yearly revenue, cost, gross profit and margin, with revenue and cost growth.

    Growth compares with the nearest earlier year present.
    """
    yearly = with_measures(lines).groupBy("year").agg(
        M.amount_sum(F.col("revenue")).alias("revenue"),
        M.amount_sum(F.col("cost")).alias("cost"),
        M.amount_sum(F.col("gross_profit")).alias("gross_profit"),
    )
    yearly = with_growth(yearly, "revenue", "year")
    yearly = with_growth(yearly, "cost", "year")
    return yearly.select(
        "year", "revenue", "revenue_growth", "cost", "cost_growth", "gross_profit",
        M.ratio(F.col("gross_profit"), F.col("revenue")).alias("gross_margin"),
    ).orderBy("year")


def annual_report_text(performance: DataFrame) -> DataFrame:
    """The yearly table as display text: ``1,234.13`` and ``12.35%``."""
    return performance.select(
        F.date_format("year", "yyyy").alias("year"),
        money_text(F.col("revenue")).alias("revenue"),
        percent_text(F.col("revenue_growth")).alias("revenue_growth"),
        money_text(F.col("cost")).alias("cost"),
        percent_text(F.col("cost_growth")).alias("cost_growth"),
        money_text(F.col("gross_profit")).alias("gross_profit"),
        percent_text(F.col("gross_margin")).alias("gross_margin"),
    )


def channel_share(lines: DataFrame) -> DataFrame:
    """Each channel's share of the year's revenue; online first, then by year."""
    per = with_measures(lines).groupBy("channel", "year").agg(
        M.amount_sum(F.col("revenue")).alias("revenue"))
    per = with_share(per, "revenue", ["year"], "revenue_share")
    online_first = F.when(F.col("channel") == M.ONLINE, 0).otherwise(1)
    return per.orderBy(online_first, "year").select("channel", "year", "revenue", "revenue_share")


def daily_channel_revenue(lines: DataFrame) -> DataFrame:
    """Lines, units and revenue per day and channel: a dashboard feed."""
    return with_measures(lines).groupBy("order_date", "channel").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        M.amount_sum(F.col("revenue")).alias("revenue"),
    )


def monthly_revenue_growth(lines: DataFrame) -> DataFrame:
    """Monthly revenue per channel against the same month a year earlier."""
    monthly = (
        with_measures(lines)
        .groupBy("channel", month_start(F.col("order_date")).alias("month"))
        .agg(M.amount_sum(F.col("revenue")).alias("revenue"))
    )
    last_year = monthly.select(
        "channel",
        F.add_months("month", 12).alias("month"),
        F.col("revenue").alias("revenue_ly"),
    )
    joined = monthly.join(last_year, ["channel", "month"], "left")
    return joined.select(
        "channel", "month", "revenue", "revenue_ly",
        M.growth(F.col("revenue"), F.col("revenue_ly")).alias("growth_ly"),
    )


def order_headers(lines: DataFrame) -> DataFrame:
    """Sales lines collapsed to orders with their date, buyer, store and totals.

    NULLs are values of their own in the grouping, so an order whose lines
    disagree gives several rows.
    """
    keys = ["order_number", "order_date", "delivery_date", "customer_key", "store_key"]
    per_order = gathered(with_measures(lines), keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        M.amount_sum(F.col("revenue")).alias("revenue"),
    )
    return per_order.select(*keys, M.channel(F.col("store_key")).alias("channel"),
                            "n_lines", "units", "revenue")


def partial_year_detection(order_lines: DataFrame) -> DataFrame:
    """Calendar years whose orders do not cover the year from 1 January to 31 December.

    Reads raw order lines. Days are de-duplicated per year before counting, so the
    count needs no distinct aggregate over the raw rows.
    """
    days = (
        order_lines.filter(F.col("order_date").isNotNull())
        .select(F.year("order_date").alias("year"), "order_date")
        .distinct()
    )
    per_year = days.groupBy("year").agg(
        F.min("order_date").alias("first_day"),
        F.max("order_date").alias("last_day"),
        F.count(F.lit(1)).alias("days_with_orders"),
    )
    first_of_year = F.make_date(F.col("year"), F.lit(1), F.lit(1))
    last_of_year = F.make_date(F.col("year"), F.lit(12), F.lit(31))
    return per_year.select(
        F.col("year").cast("int").alias("year"), "first_day", "last_day", "days_with_orders",
        ((F.col("last_day") < last_of_year) | (F.col("first_day") > first_of_year)).alias("partial"),
    ).orderBy("year")



def basket_size(lines: DataFrame) -> DataFrame:
    """Average basket per year and channel: lines, units and revenue per order.

    Orders are the rows of :func:`order_headers`; revenue averages over orders with
    a price.
    """
    headers = order_headers(lines)
    per = headers.groupBy(F.trunc("order_date", "year").alias("year"), "channel").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("n_lines").alias("_lines"),
        F.sum("units").alias("_units"),
        M.amount_sum(F.col("revenue")).alias("revenue"),
        F.count("revenue").alias("_priced"),
    )
    return per.select(
        "year", "channel", "orders",
        M.ratio(F.col("_lines"), F.col("orders")).alias("lines_per_order"),
        M.ratio(F.col("_units"), F.col("orders")).alias("units_per_order"),
        "revenue",
        M.ratio(F.col("revenue"), F.col("_priced")).alias("revenue_per_order"),
    )


# Reference SQL (DuckDB) over the raw tables registered as views.
ANNUAL_PERFORMANCE_SQL = star_sql("""
yearly AS (
    SELECT year, CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue, CAST(sum(cost) AS DECIMAL(38,3)) AS cost,
           CAST(sum(gross_profit) AS DECIMAL(38,3)) AS gross_profit
    FROM measured GROUP BY year
),
previous AS (
    SELECT *, lag(revenue) OVER (ORDER BY year) AS prev_revenue, lag(cost) OVER (ORDER BY year) AS prev_cost
    FROM yearly
)
SELECT year, revenue,
       CAST(revenue - prev_revenue AS DOUBLE) / NULLIF(CAST(prev_revenue AS DOUBLE), 0) AS revenue_growth,
       cost,
       CAST(cost - prev_cost AS DOUBLE) / NULLIF(CAST(prev_cost AS DOUBLE), 0) AS cost_growth,
       gross_profit,
       CAST(gross_profit AS DOUBLE) / NULLIF(CAST(revenue AS DOUBLE), 0) AS gross_margin
FROM previous
""")


def sales_with_dimensions(lines: DataFrame, stores: DataFrame, products: DataFrame,
                          customers: DataFrame) -> DataFrame:
    """Every line widened with store, product and customer attributes for ad hoc work.

    Each attribute is NULL when the key matches nothing. The dimensions are keyed,
    so no line is repeated. Customers, by far the most, come first, while lines are narrow.
    """
    widened = (
        with_measures(lines)
        .join(customers.select("customer_key", F.col("country").alias("customer_country")),
              "customer_key", "left")
        .join(stores.select("store_key", F.col("country").alias("store_country"),
                            F.col("state").alias("store_state")), "store_key", "left")
        .join(products.select("product_key", "brand", "category"), "product_key", "left")
    )
    return widened.select(
        "order_number", "line", "order_date", "channel", "store_country", "store_state", "brand",
        "category", "customer_country", "quantity", F.col("revenue").cast("decimal(21,3)").alias("revenue"),
    )

ANNUAL_REPORT_TEXT_SQL = "WITH performance AS (" + ANNUAL_PERFORMANCE_SQL + """)
SELECT strftime(year, '%Y') AS year,
       format('{:,.2f}', round(revenue, 2)) AS revenue,
       format('{:,.2f}', round(CAST(revenue_growth AS DECIMAL(30,12)) * 100, 2)) || '%' AS revenue_growth,
       format('{:,.2f}', round(cost, 2)) AS cost,
       format('{:,.2f}', round(CAST(cost_growth AS DECIMAL(30,12)) * 100, 2)) || '%' AS cost_growth,
       format('{:,.2f}', round(gross_profit, 2)) AS gross_profit,
       format('{:,.2f}', round(CAST(gross_margin AS DECIMAL(30,12)) * 100, 2)) || '%' AS gross_margin
FROM performance
"""

CHANNEL_SHARE_SQL = star_sql("""
per AS (
    SELECT channel, year, CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue FROM measured GROUP BY channel, year
)
SELECT channel, year, revenue,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(sum(revenue) OVER (PARTITION BY year) AS DOUBLE), 0) AS revenue_share
FROM per
""")

DAILY_CHANNEL_REVENUE_SQL = star_sql("""
SELECT order_date, channel, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue
FROM measured GROUP BY order_date, channel
""")

MONTHLY_REVENUE_GROWTH_SQL = star_sql("""
monthly AS (
    SELECT channel, CAST(date_trunc('month', order_date) AS DATE) AS month,
           CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue
    FROM measured GROUP BY ALL
)
SELECT a.channel, a.month, a.revenue, b.revenue AS revenue_ly,
       CAST(a.revenue - b.revenue AS DOUBLE) / NULLIF(CAST(b.revenue AS DOUBLE), 0) AS growth_ly
FROM monthly a
LEFT JOIN monthly b ON b.channel = a.channel AND b.month = CAST(a.month - INTERVAL 12 MONTH AS DATE)
""")

ORDER_HEADERS_SQL = star_sql("""
SELECT order_number, order_date, delivery_date, customer_key, store_key,
       CASE WHEN store_key = '0' THEN 'online' ELSE 'physical' END AS channel,
       count(*) AS n_lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue
FROM measured GROUP BY order_number, order_date, delivery_date, customer_key, store_key
""")

PARTIAL_YEAR_DETECTION_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, min(order_date) AS first_day, max(order_date) AS last_day,
       count(DISTINCT order_date) AS days_with_orders,
       max(order_date) < make_date(year(order_date), 12, 31) OR min(order_date) > make_date(year(order_date), 1, 1)
           AS partial
FROM order_lines WHERE order_date IS NOT NULL GROUP BY year(order_date)
"""

SALES_WITH_DIMENSIONS_SQL = star_sql("""
SELECT m.order_number, m.line, m.order_date, m.channel, s.country AS store_country, s.state AS store_state,
       p.brand, p.category, c.country AS customer_country, m.quantity,
       CAST(m.revenue AS DECIMAL(21,3)) AS revenue
FROM measured m
LEFT JOIN stores s ON s.store_key = m.store_key
LEFT JOIN products p ON p.product_key = m.product_key
LEFT JOIN customers c ON c.customer_key = m.customer_key
""")

BASKET_SIZE_SQL = star_sql("""
headers AS (
    SELECT order_number, order_date, delivery_date, customer_key, store_key,
           CASE WHEN store_key = '0' THEN 'online' ELSE 'physical' END AS channel,
           count(*) AS n_lines, sum(quantity) AS units, CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue
    FROM measured GROUP BY order_number, order_date, delivery_date, customer_key, store_key
)
SELECT CAST(date_trunc('year', order_date) AS DATE) AS year, channel, count(*) AS orders,
       CAST(sum(n_lines) AS DOUBLE) / count(*) AS lines_per_order,
       CAST(sum(units) AS DOUBLE) / count(*) AS units_per_order,
       CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue,
       CAST(sum(revenue) AS DOUBLE) / NULLIF(CAST(count(revenue) AS DOUBLE), 0) AS revenue_per_order
FROM headers GROUP BY ALL
""")
