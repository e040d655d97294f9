"""Store productivity: ranking, country drill-down, activity span, yearly series, age.

Lines are aggregated per store key first, and only those few rows meet the store
list, so no line-level join with stores is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import measures as M
from tillroll.functions.calendar import calendar_years_between
from tillroll.operators.windows import dense_rank_desc, with_growth
from tillroll.plans.lines import with_measures
from tillroll.plans.star_schema_sql import star_sql

GROUP = ["state", "country", "open_date"]


def _store_sales(lines: DataFrame) -> DataFrame:
    """Per store key: revenue, gross profit, first and last sale."""
    return with_measures(lines).groupBy("store_key").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("gross_profit").alias("gross_profit"),
        F.min("order_date").alias("first_sale"),
        F.max("order_date").alias("last_sale"),
    )


def _area(square_meters) -> F.Column:
    return F.trim(square_meters).try_cast("decimal(18,3)")


def _ranked_groups(per_store: DataFrame, shops: DataFrame, as_of: dt.date) -> DataFrame:
    attrs = shops.select("store_key", *GROUP, "square_meters")
    joined = per_store.join(attrs, "store_key", "left")
    groups = joined.groupBy(*GROUP).agg(
        M.amount_sum(F.col("revenue")).alias("revenue"),
        M.amount_sum(F.col("gross_profit")).alias("gross_profit"),
        F.max(_area(F.col("square_meters"))).alias("area"),
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
    )
    per_m2 = F.when(
        F.col("area").isNotNull() & (F.col("area") != 0),
        F.round(F.col("revenue").cast("decimal(30,3)") / F.col("area"), 3),
    ).cast("double")
    return groups.select(
        *GROUP,
        calendar_years_between(F.col("open_date"), F.lit(as_of)).alias("age_years"),
        dense_rank_desc("revenue").alias("revenue_rank"),
        "revenue", "gross_profit",
        per_m2.alias("revenue_per_m2"),
        "first_sale", "last_sale",
    )


def store_ranking(lines: DataFrame, shops: DataFrame, as_of: dt.date) -> DataFrame:
    """Stores grouped by ``(state, country, open_date)``, dense-ranked by revenue.

    Sorted by revenue per square metre, descending, NULLs (the online shop) last.
    """
    ranked = _ranked_groups(_store_sales(lines), shops, as_of)
    return ranked.orderBy(F.col("revenue_per_m2").desc_nulls_last()).select(
        *GROUP, "age_years", "revenue_rank", "revenue", "gross_profit", "revenue_per_m2")


def store_country_drilldown(lines: DataFrame, shops: DataFrame, country: str,
                            as_of: dt.date) -> DataFrame:
    """:func:`store_ranking` for the stores of one country, with first and last sale.

    The rank is computed among that country's groups only.
    """
    in_country = shops.filter(F.col("country") == F.lit(country))
    per_store = _store_sales(lines).join(in_country.select("store_key"), "store_key", "left_semi")
    ranked = _ranked_groups(per_store, in_country, as_of)
    return ranked.orderBy(F.col("revenue_per_m2").desc_nulls_last())


def store_activity_span(sales: DataFrame, shops: DataFrame, gap_days: int = 90) -> DataFrame:
    """For every shop: first and last sale, line count, and whether it went dormant.

    Reads all sales rows, no year excluded. Dormant means no sale at all, or a last
    sale more than ``gap_days`` before the latest order date of all sales.
    """
    per_store = sales.groupBy("store_key").agg(
        F.min("order_date").alias("first_sale"),
        F.max("order_date").alias("last_sale"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    latest = per_store.withColumn("_latest", F.max("last_sale").over(Window.partitionBy()))
    joined = shops.select("store_key", "country", "state").join(latest, "store_key", "left")
    dormant = F.col("last_sale").isNull() | (F.datediff(F.col("_latest"), F.col("last_sale")) > gap_days)
    return joined.select(
        "store_key", "country", "state", "first_sale", "last_sale",
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        dormant.alias("dormant"),
    )


def store_yearly_performance(lines: DataFrame) -> DataFrame:
    """Lines, revenue and gross profit per store and year, with revenue growth."""
    yearly = with_measures(lines).groupBy("store_key", "year").agg(
        F.count(F.lit(1)).alias("lines"),
        M.amount_sum(F.col("revenue")).alias("revenue"),
        M.amount_sum(F.col("gross_profit")).alias("gross_profit"),
    )
    return with_growth(yearly, "revenue", "year", ["store_key"])


def store_age_profile(ranking: DataFrame) -> DataFrame:
    """Revenue per square metre of store groups by age in years."""
    measured = ranking.filter(F.col("revenue_per_m2").isNotNull())
    return measured.groupBy("age_years").agg(
        F.count(F.lit(1)).alias("stores"),
        M.amount_sum(F.col("revenue")).alias("revenue"),
        F.avg("revenue_per_m2").alias("mean_revenue_per_m2"),
    ).orderBy("age_years")


def store_productivity_trend(lines: DataFrame, shops: DataFrame) -> DataFrame:
    """Revenue per square metre of each store and year, with its change over the
    store's previous year. Stores without a usable area get NULL productivity."""
    yearly = with_measures(lines).groupBy("store_key", "year").agg(
        M.amount_sum(F.col("revenue")).alias("revenue"))
    areas = shops.select("store_key", _area(F.col("square_meters")).alias("area"))
    joined = yearly.join(areas, "store_key", "left")
    per_m2 = F.when(F.col("area") != 0, F.col("revenue").cast("double") / F.col("area").cast("double"))
    trend = joined.withColumn("revenue_per_m2", per_m2)
    trend = with_growth(trend, "revenue_per_m2", "year", ["store_key"], name="productivity_growth")
    return trend.select("store_key", "year", "revenue", "area", "revenue_per_m2", "productivity_growth")


# Reference SQL (DuckDB). The reference date is the last order date of the raw
# order lines and the drill-down country is the one with the most physical stores,
# as the named jobs choose them.
_STORE_GROUPS = """
as_of AS (SELECT max(order_date) AS day FROM order_lines),
store_lines AS (
    SELECT m.*, s.state, s.country, s.open_date, s.square_meters
    FROM measured m LEFT JOIN shops s ON s.store_key = m.store_key
),
store_groups AS (
    SELECT state, country, open_date,
           CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue, CAST(sum(gross_profit) AS DECIMAL(38,3)) AS gross_profit,
           max(try_cast(trim(square_meters) AS DECIMAL(18,3))) AS area,
           min(order_date) AS first_sale, max(order_date) AS last_sale
    FROM store_lines {where} GROUP BY state, country, open_date
)
SELECT state, country, open_date,
       CAST(year((SELECT day FROM as_of)) - year(open_date) AS INTEGER) AS age_years,
       CAST(dense_rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
       revenue, gross_profit,
       CASE WHEN area IS NOT NULL AND area <> 0 THEN round(CAST(revenue AS DOUBLE) / CAST(area AS DOUBLE), 3) END
           AS revenue_per_m2
       {extra}
FROM store_groups
"""

STORE_RANKING_SQL = star_sql(_STORE_GROUPS.format(where="", extra=""))

STORE_COUNTRY_DRILLDOWN_SQL = star_sql(_STORE_GROUPS.format(
    where="""WHERE country = (
        SELECT country FROM shops WHERE store_key <> '0' AND country IS NOT NULL
        GROUP BY country ORDER BY count(*) DESC, country LIMIT 1)""",
    extra=", first_sale, last_sale",
))

STORE_ACTIVITY_SPAN_SQL = star_sql("""
per_store AS (
    SELECT store_key, min(order_date) AS first_sale, max(order_date) AS last_sale, count(*) AS n_lines
    FROM sales GROUP BY store_key
)
SELECT s.store_key, s.country, s.state, p.first_sale, p.last_sale, COALESCE(p.n_lines, 0) AS n_lines,
       p.last_sale IS NULL OR p.last_sale < (SELECT max(order_date) FROM sales) - 90 AS dormant
FROM shops s LEFT JOIN per_store p ON p.store_key = s.store_key
""")

STORE_YEARLY_PERFORMANCE_SQL = star_sql("""
yearly AS (
    SELECT store_key, year, count(*) AS lines, CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue,
           CAST(sum(gross_profit) AS DECIMAL(38,3)) AS gross_profit
    FROM measured GROUP BY store_key, year
)
SELECT store_key, year, lines, revenue, gross_profit,
       CAST(revenue - lag(revenue) OVER w AS DOUBLE) / NULLIF(CAST(lag(revenue) OVER w AS DOUBLE), 0)
           AS revenue_growth
FROM yearly WINDOW w AS (PARTITION BY store_key ORDER BY year)
""")

STORE_AGE_PROFILE_SQL = "WITH ranking AS (" + STORE_RANKING_SQL + """)
SELECT age_years, count(*) AS stores, CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue,
       avg(revenue_per_m2) AS mean_revenue_per_m2
FROM ranking WHERE revenue_per_m2 IS NOT NULL GROUP BY age_years
"""

STORE_PRODUCTIVITY_TREND_SQL = star_sql("""
yearly AS (
    SELECT store_key, year, CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue FROM measured GROUP BY store_key, year
),
joined AS (
    SELECT y.store_key, y.year, y.revenue, try_cast(trim(s.square_meters) AS DECIMAL(18,3)) AS area
    FROM yearly y LEFT JOIN shops s ON s.store_key = y.store_key
),
measured_area AS (
    SELECT *, CASE WHEN area <> 0 THEN CAST(revenue AS DOUBLE) / CAST(area AS DOUBLE) END AS revenue_per_m2
    FROM joined
)
SELECT store_key, year, revenue, area, revenue_per_m2,
       (revenue_per_m2 - lag(revenue_per_m2) OVER w) / NULLIF(lag(revenue_per_m2) OVER w, 0)
           AS productivity_growth
FROM measured_area WINDOW w AS (PARTITION BY store_key ORDER BY year)
""")
