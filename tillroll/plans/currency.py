"""Currency effects: lines in local currency, per-currency revenue, and the gap
between growth measured in USD and in the local currency of physical stores.

Rates are looked up on the exact order day and exact currency text; there is no
as-of fallback, so a missing rate leaves the local amount NULL. The rate table is
bounded by days times currencies, so Spark broadcasts it when its measured size
allows and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import measures as M
from tillroll.operators.windows import with_growth
from tillroll.plans.lines import with_measures
from tillroll.plans.star_schema_sql import star_sql
from tillroll.sources.schemas import AMOUNT, LOCAL_AMOUNT

BASE_CURRENCY = "USD"


def _not_base(base: str) -> Column:
    """Currency text other than ``base``; NULL currency counts as not the base."""
    return ~F.col("currency").eqNullSafe(F.lit(base))


def single_rates(rates: DataFrame) -> DataFrame:
    """One rate per ``(date, currency)``; NULL when the rows disagree."""
    return rates.groupBy("date", "currency").agg(
        F.when(F.min("rate") == F.max("rate"), F.min("rate")).alias("rate"))


def local_currency_lines(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Each line's revenue in USD and in its sale currency, with its order date and whether it has a price."""
    lookup = single_rates(rates).withColumnRenamed("date", "order_date")
    measured = with_measures(lines).select(
        "order_number", "line", "order_date", "currency", "revenue", F.col("unit_price_usd").isNotNull().alias("priced"))
    joined = measured.join(lookup, ["order_date", "currency"], "left")
    return joined.select(
        "order_number", "line", "currency", "rate",
        F.col("revenue").cast(AMOUNT).alias("revenue_usd"),
        (F.col("revenue") * F.col("rate")).cast(LOCAL_AMOUNT).alias("revenue_local"),
        "order_date", "priced",
    )


def sales_in_local_currency(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Each line's revenue in USD and in its sale currency at that day's rate.

    The rate is the one rate held by the rate rows of the line's day and currency;
    NULL when there are none or they disagree.
    """
    return local_currency_lines(lines, rates).drop("order_date", "priced")


def currency_revenue(local: DataFrame) -> DataFrame:
    """Yearly revenue per sale currency in USD and local money, and unconverted lines.

    ``local`` is the output of :func:`local_currency_lines`.
    """
    return local.groupBy(F.trunc("order_date", "year").alias("year"), "currency").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("revenue_usd").cast(AMOUNT).alias("revenue_usd"),
        F.sum("revenue_local").cast(LOCAL_AMOUNT).alias("revenue_local"),
        F.count(F.when(F.col("priced") & F.col("revenue_local").isNull(), 1))
        .alias("unconverted_lines"),
    )


def check_missing_rates(lines: DataFrame, rates: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    """Non-base lines that find no rate for their currency on their order date."""
    known = rates.select(F.col("date").alias("order_date"), "currency").distinct()
    candidates = lines.filter(_not_base(base)).select(
        "order_number", "line", "order_date", "store_key", "currency")
    return candidates.join(known, ["order_date", "currency"], "left_anti").select(
        "order_number", "line", "order_date", "store_key", "currency")


def _physical_foreign_lines(lines: DataFrame, rates: DataFrame, base: str,
                            online_key: str) -> DataFrame:
    """Physical, non-base lines paired with every rate row of their day and currency.

    Repeated rate rows repeat the line, as an exact-day lookup on an unkeyed table
    does; a line with no rate stays once with a NULL rate.
    """
    taking_part = with_measures(lines, online_key).filter(
        F.col("store_key").isNotNull() & (F.col("store_key") != F.lit(online_key)) & _not_base(base)
    ).select("store_key", "year", "currency", "order_date", "revenue")
    rate_rows = rates.filter(F.col("currency").isNotNull()).select(
        F.col("date").alias("order_date"), "currency", "rate", F.lit(True).alias("_rated"))
    return taking_part.join(rate_rows, ["order_date", "currency"], "left")


def store_year_currency_totals(lines: DataFrame, rates: DataFrame, base: str = BASE_CURRENCY,
                               online_key: str = M.ONLINE_STORE) -> DataFrame:
    """USD and local revenue per physical store, year and currency, and lines without a rate."""
    paired = _physical_foreign_lines(lines, rates, base, online_key)
    return paired.groupBy("store_key", "year", "currency").agg(
        F.sum("revenue").cast(AMOUNT).alias("usd_sum"),
        F.sum(F.col("revenue") * F.col("rate")).cast(LOCAL_AMOUNT).alias("local_sum"),
        F.count(F.when(F.col("_rated").isNull(), 1)).alias("missing_rate_lines"),
    )


def fx_growth_gap(lines: DataFrame, rates: DataFrame, base: str = BASE_CURRENCY,
                  threshold: float = 0.1, online_key: str = M.ONLINE_STORE) -> DataFrame:
    """Store-years whose USD growth and local-currency growth differ by more than
    ``threshold``. Growth runs per store and currency over the nearest earlier year,
    so first years drop out."""
    totals = store_year_currency_totals(lines, rates, base, online_key)
    series = ["store_key", "currency"]
    totals = with_growth(totals, "usd_sum", "year", series, name="usd_growth")
    totals = with_growth(totals, "local_sum", "year", series, name="local_growth")
    gap = F.col("usd_growth") - F.col("local_growth")
    return (
        totals.withColumn("growth_gap", gap)
        .filter(F.abs(F.col("growth_gap")) > F.lit(threshold))
        .select("store_key", "year", "currency", "usd_growth", "local_growth", "growth_gap")
        .orderBy("store_key", "currency", "year")
    )


# Reference SQL (DuckDB).
_LOCAL_LINES = """
single_rates AS (
    SELECT date, currency, CASE WHEN min(rate) = max(rate) THEN min(rate) END AS rate
    FROM fx_rates GROUP BY date, currency
),
local_lines AS (
    SELECT m.order_number, m.line, m.currency, r.rate, CAST(m.revenue AS DECIMAL(38,3)) AS revenue_usd,
           CAST(m.revenue * r.rate AS DECIMAL(38,8)) AS revenue_local, m.order_date,
           m.unit_price_usd IS NOT NULL AS priced
    FROM measured m LEFT JOIN single_rates r ON r.currency = m.currency AND r.date = m.order_date
)"""

SALES_IN_LOCAL_CURRENCY_SQL = star_sql(_LOCAL_LINES + """
SELECT order_number, line, currency, rate, revenue_usd, revenue_local FROM local_lines
""")

CURRENCY_REVENUE_SQL = star_sql(_LOCAL_LINES + """
SELECT CAST(date_trunc('year', order_date) AS DATE) AS year, currency, count(*) AS lines,
       CAST(sum(revenue_usd) AS DECIMAL(38,3)) AS revenue_usd, CAST(sum(revenue_local) AS DECIMAL(38,8)) AS revenue_local,
       count(*) FILTER (WHERE priced AND revenue_local IS NULL) AS unconverted_lines
FROM local_lines GROUP BY ALL
""")

CHECK_MISSING_RATES_SQL = star_sql("""
SELECT l.order_number, l.line, l.order_date, l.store_key, l.currency FROM lines l
WHERE l.currency IS DISTINCT FROM 'USD'
  AND NOT EXISTS (SELECT 1 FROM fx_rates f WHERE f.currency = l.currency AND f.date = l.order_date)
""")

_STORE_YEAR_TOTALS = """
paired AS (
    SELECT m.store_key, m.year, m.currency, m.revenue, f.rate, f.date IS NOT NULL AS rated
    FROM measured m LEFT JOIN fx_rates f ON f.currency = m.currency AND f.date = m.order_date
    WHERE m.store_key IS NOT NULL AND m.store_key <> '0' AND m.currency IS DISTINCT FROM 'USD'
),
totals AS (
    SELECT store_key, year, currency, CAST(sum(revenue) AS DECIMAL(38,3)) AS usd_sum,
           CAST(sum(revenue * rate) AS DECIMAL(38,8)) AS local_sum,
           count(*) FILTER (WHERE NOT rated) AS missing_rate_lines
    FROM paired GROUP BY store_key, year, currency
)"""

STORE_YEAR_CURRENCY_TOTALS_SQL = star_sql(_STORE_YEAR_TOTALS + """
SELECT * FROM totals
""")

FX_GROWTH_GAP_SQL = star_sql(_STORE_YEAR_TOTALS + """,
growth AS (
    SELECT store_key, year, currency,
           CAST(usd_sum - lag(usd_sum) OVER w AS DOUBLE) / NULLIF(CAST(lag(usd_sum) OVER w AS DOUBLE), 0) AS usd_growth,
           CAST(local_sum - lag(local_sum) OVER w AS DOUBLE) / NULLIF(CAST(lag(local_sum) OVER w AS DOUBLE), 0)
               AS local_growth
    FROM totals WINDOW w AS (PARTITION BY store_key, currency ORDER BY year)
)
SELECT store_key, year, currency, usd_growth, local_growth, usd_growth - local_growth AS growth_gap
FROM growth WHERE abs(usd_growth - local_growth) > 0.1
""")
