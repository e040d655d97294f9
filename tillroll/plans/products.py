"""Product analyses: Pareto curves, top and star products, yearly, category and brand views.

Lines are first reduced to one row per ``(product_key, year)`` with units, revenue
and gross profit; product attributes are joined to that aggregate, never to the
lines themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import measures as M
from tillroll.operators.ranking import with_dense_rank
from tillroll.operators.running import descending_running_total, order_running
from tillroll.operators.windows import with_growth, with_share
from tillroll.plans.lines import with_measures
from tillroll.plans.star_schema_sql import star_sql
from tillroll.session import checkpoint_root
from tillroll.sources.schemas import AMOUNT


def product_year_totals(lines: DataFrame) -> DataFrame:
    """Units, revenue and gross profit per ``(product_key, year)``."""
    return with_measures(lines).groupBy("product_key", "year").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        M.amount_sum(F.col("revenue")).alias("revenue"),
        M.amount_sum(F.col("gross_profit")).alias("gross_profit"),
    )


def product_totals(lines: DataFrame) -> DataFrame:
    """Units and gross profit per product over all analysed lines."""
    return with_measures(lines).groupBy("product_key").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        M.amount_sum(F.col("gross_profit")).alias("gross_profit"),
    )


def pareto_units(lines: DataFrame, buckets: int | None = None, totals: DataFrame | None = None) -> DataFrame:
    """Units per product, largest first (ties by key), with the running share of units.

    ``totals`` may pass a materialised :func:`product_totals` to reuse.
    """
    if totals is None:
        per = lines.groupBy("product_key").agg(F.sum("quantity").cast("bigint").alias("units"))
    else:
        per = totals.select("product_key", "units")
    curve = descending_running_total(per, "product_key", "units", buckets, materialize=totals is None)
    return order_running(curve, "product_key", "units").select(
        "product_key", "units",
        F.col("total").cast("bigint").alias("total"),
        F.col("running_total").cast("bigint").alias("running_total"),
        "running_share",
    )


def pareto_profit(lines: DataFrame, buckets: int | None = None, totals: DataFrame | None = None) -> DataFrame:
    """Gross profit per product, largest first, with the running share of profit.

    Profit can be negative, so the share can fall along the curve.
    """
    if totals is None:
        per = with_measures(lines).groupBy("product_key").agg(
            M.amount_sum(F.col("gross_profit")).alias("gross_profit"))
    else:
        per = totals.select("product_key", "gross_profit")
    curve = descending_running_total(per, "product_key", "gross_profit", buckets,
                                     materialize=totals is None)
    return order_running(curve, "product_key", "gross_profit").select(
        "product_key", "gross_profit",
        F.col("total").cast(AMOUNT).alias("total"),
        F.col("running_total").cast(AMOUNT).alias("running_total"),
        "running_share",
    )


def top_products_by_units(lines: DataFrame, cutoff: float = 0.1,
                          totals: DataFrame | None = None) -> DataFrame:
    """Head of the units curve: running share strictly below ``cutoff``."""
    return pareto_units(lines, totals=totals).filter(F.col("running_share") < cutoff).select(
        "product_key", "units", "running_share")


def top_products_by_profit(lines: DataFrame, cutoff: float = 0.1,
                           totals: DataFrame | None = None) -> DataFrame:
    """Products whose running share of profit is below ``cutoff``; every row tested."""
    return pareto_profit(lines, totals=totals).filter(F.col("running_share") < cutoff).select(
        "product_key", "gross_profit", "running_share")


def star_products(lines: DataFrame, products: DataFrame, cutoff: float = 0.1) -> DataFrame:
    """Loaded products that lead both by units and by gross profit.

    Both curves come from one per-product aggregate, checkpointed once.
    """
    checkpoint_root(lines.sparkSession)
    totals = product_totals(lines).checkpoint(eager=True)
    both = (
        top_products_by_units(lines, cutoff, totals).select("product_key")
        .intersect(top_products_by_profit(lines, cutoff, totals).select("product_key"))
    )
    return products.join(both, "product_key", "left_semi")


def product_yearly_performance(lines: DataFrame) -> DataFrame:
    """Units, revenue and profit per product and year, with the revenue rank in the year."""
    return with_dense_rank(product_year_totals(lines), "revenue", ["year"], "revenue_rank")


def _with_attributes(lines: DataFrame, products: DataFrame, attributes: list[str]) -> DataFrame:
    totals = product_year_totals(lines)
    attrs = products.select("product_key", *attributes)
    return totals.join(attrs, "product_key", "left")


def category_performance(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, profit, margin and growth per category, subcategory and year."""
    joined = _with_attributes(lines, products, ["category", "subcategory"])
    per = joined.groupBy("category", "subcategory", "year").agg(
        F.sum("units").cast("bigint").alias("units"),
        M.amount_sum(F.col("revenue")).alias("revenue"),
        M.amount_sum(F.col("gross_profit")).alias("gross_profit"),
    )
    per = per.withColumn("gross_margin", M.ratio(F.col("gross_profit"), F.col("revenue")))
    return with_growth(per, "revenue", "year", ["category", "subcategory"])


def brand_share(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each brand's share of the year's revenue (unknown products form a NULL brand)."""
    joined = _with_attributes(lines, products, ["brand"])
    per = joined.groupBy("brand", "year").agg(M.amount_sum(F.col("revenue")).alias("revenue"))
    return with_share(per, "revenue", ["year"], "revenue_share")


def loss_making_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Products priced below cost, sold or not, with units and the gross loss."""
    losing = products.filter(F.col("unit_price_usd") < F.col("unit_cost_usd")).select(
        "product_key", "unit_cost_usd", "unit_price_usd")
    sold = with_measures(lines).join(losing.select("product_key"), "product_key", "left_semi")
    per = sold.groupBy("product_key").agg(
        F.sum("quantity").alias("units"), F.sum("gross_profit").alias("gross_profit"))
    joined = losing.join(per, "product_key", "left")
    return joined.select(
        "product_key", "unit_cost_usd", "unit_price_usd",
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.col("gross_profit"), F.lit(0)).cast(AMOUNT).alias("gross_profit"),
    )


def color_influence(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sales of each color of products that are otherwise the same.

    Such products form a model: their name without its ending in a space and the color. A
    name that doesn't end so, or a product without a color, is a model by itself. Every
    product counts, sold or not; ``units_share`` compares the colors of a model.
    """
    ending = F.concat(F.lit(" "), F.col("color"))
    model = F.when(F.endswith("name", ending), F.expr("left(name, length(name) - length(color) - 1)")).otherwise(F.col("name"))
    sold = with_measures(lines).groupBy("product_key").agg(
        F.sum("quantity").alias("units"), M.amount_sum(F.col("revenue")).alias("revenue"),
        M.amount_sum(F.col("gross_profit")).alias("gross_profit"))
    per = products.select("product_key", model.alias("model"), "color").join(sold, "product_key", "left") \
        .groupBy("model", "color").agg(
            F.count(F.lit(1)).alias("products"),
            F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
            *(F.coalesce(M.amount_sum(F.col(c)), F.lit(0)).cast(AMOUNT).alias(c) for c in ("revenue", "gross_profit")))
    whole = Window.partitionBy("model")
    return per.select(
        "model", "color", F.count(F.lit(1)).over(whole).alias("colors"), "products", "units", "revenue", "gross_profit",
        M.ratio(F.col("units"), F.sum("units").over(whole)).alias("units_share"))


# Reference SQL (DuckDB): plain ordered windows over all products.
PARETO_UNITS_SQL = star_sql("""
per_product AS (SELECT product_key, CAST(sum(quantity) AS BIGINT) AS units FROM lines GROUP BY product_key),
curve AS (
    SELECT product_key, units, CAST(sum(units) OVER () AS BIGINT) AS total,
           CAST(sum(units) OVER (ORDER BY units DESC, product_key ASC NULLS LAST
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
    FROM per_product
)
SELECT product_key, units, total, running_total,
       CAST(running_total AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) AS running_share
FROM curve
""")

PARETO_PROFIT_SQL = star_sql("""
per_product AS (
    SELECT product_key, CAST(sum(gross_profit) AS DECIMAL(38,3)) AS gross_profit FROM measured GROUP BY product_key
),
curve AS (
    SELECT product_key, gross_profit, CAST(sum(gross_profit) OVER () AS DECIMAL(38,3)) AS total,
           CAST(sum(gross_profit) OVER (ORDER BY gross_profit DESC NULLS LAST, product_key ASC NULLS LAST
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,3))
               AS running_total
    FROM per_product
)
SELECT product_key, gross_profit, total, running_total,
       CAST(running_total AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) AS running_share
FROM curve
""")

TOP_PRODUCTS_BY_UNITS_SQL = ("SELECT product_key, units, running_share FROM (" + PARETO_UNITS_SQL
                             + ") WHERE running_share < 0.1")

TOP_PRODUCTS_BY_PROFIT_SQL = ("SELECT product_key, gross_profit, running_share FROM (" + PARETO_PROFIT_SQL
                              + ") WHERE running_share < 0.1")

STAR_PRODUCTS_SQL = star_sql("""
SELECT * FROM products
WHERE product_key IN (SELECT product_key FROM (""" + TOP_PRODUCTS_BY_UNITS_SQL + """))
  AND product_key IN (SELECT product_key FROM (""" + TOP_PRODUCTS_BY_PROFIT_SQL + """))
""")

_PRODUCT_YEARS = """
product_years AS (
    SELECT product_key, year, CAST(sum(quantity) AS BIGINT) AS units,
           CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue, CAST(sum(gross_profit) AS DECIMAL(38,3)) AS gross_profit
    FROM measured GROUP BY product_key, year
)"""

PRODUCT_YEARLY_PERFORMANCE_SQL = star_sql(_PRODUCT_YEARS + """
SELECT product_key, year, units, revenue, gross_profit,
       CAST(dense_rank() OVER (PARTITION BY year ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM product_years
""")

CATEGORY_PERFORMANCE_SQL = star_sql("""
categories AS (
    SELECT p.category, p.subcategory, m.year, CAST(sum(m.quantity) AS BIGINT) AS units,
           CAST(sum(m.revenue) AS DECIMAL(38,3)) AS revenue, CAST(sum(m.gross_profit) AS DECIMAL(38,3)) AS gross_profit
    FROM measured m LEFT JOIN products p ON p.product_key = m.product_key
    GROUP BY p.category, p.subcategory, m.year
)
SELECT category, subcategory, year, units, revenue, gross_profit,
       CAST(gross_profit AS DOUBLE) / NULLIF(CAST(revenue AS DOUBLE), 0) AS gross_margin,
       CAST(revenue - lag(revenue) OVER w AS DOUBLE) / NULLIF(CAST(lag(revenue) OVER w AS DOUBLE), 0)
           AS revenue_growth
FROM categories WINDOW w AS (PARTITION BY category, subcategory ORDER BY year)
""")

BRAND_SHARE_SQL = star_sql("""
brands AS (
    SELECT p.brand, m.year, CAST(sum(m.revenue) AS DECIMAL(38,3)) AS revenue
    FROM measured m LEFT JOIN products p ON p.product_key = m.product_key
    GROUP BY p.brand, m.year
)
SELECT brand, year, revenue,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(sum(revenue) OVER (PARTITION BY year) AS DOUBLE), 0) AS revenue_share
FROM brands
""")

LOSS_MAKING_PRODUCTS_SQL = star_sql("""
sold AS (
    SELECT product_key, sum(quantity) AS units, sum(gross_profit) AS gross_profit FROM measured GROUP BY product_key
)
SELECT p.product_key, p.unit_cost_usd, p.unit_price_usd, CAST(COALESCE(s.units, 0) AS BIGINT) AS units,
       CAST(COALESCE(s.gross_profit, 0) AS DECIMAL(38,3)) AS gross_profit
FROM products p LEFT JOIN sold s ON s.product_key = p.product_key
WHERE p.unit_price_usd < p.unit_cost_usd
""")
