"""The analysed sales lines and the star schema they come from.

``enriched_lines`` attaches unit cost and price to each sales line and drops the
partial last year; every analysis starts from it. ``Star`` bundles the validated
tables, either computed from raw inputs or read from a loaded database.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import measures as M
from tillroll.functions.calendar import outside_year, year_start
from tillroll.plans import loading
from tillroll.plans.star_schema_sql import star_sql
from tillroll.sources.raw import RawTables
from tillroll.sources.schemas import SALES_COLUMNS

EXCLUDE_YEAR = 2021


def enriched_lines(sales: DataFrame, products: DataFrame,
                   exclude_year: int | None = EXCLUDE_YEAR) -> DataFrame:
    """Sales lines with ``unit_cost_usd`` and ``unit_price_usd`` of their product.

    Lines without an order date or in ``exclude_year`` are dropped. A line whose
    product is unknown or was rejected keeps NULL prices and stays.
    """
    prices = products.select("product_key", "unit_cost_usd", "unit_price_usd")
    kept = sales.filter(F.col("order_date").isNotNull() & outside_year(F.col("order_date"), exclude_year))
    return kept.join(prices, "product_key", "left").select(*SALES_COLUMNS, "unit_cost_usd",
                                                           "unit_price_usd")


def with_measures(lines: DataFrame, online_key: str = M.ONLINE_STORE) -> DataFrame:
    """Add ``channel``, ``year``, ``revenue``, ``cost`` and ``gross_profit`` per line."""
    q, price, unit_cost = F.col("quantity"), F.col("unit_price_usd"), F.col("unit_cost_usd")
    return lines.select(
        "*",
        M.channel(F.col("store_key"), online_key).alias("channel"),
        year_start(F.col("order_date")).alias("year"),
        M.revenue(q, price).alias("revenue"),
        M.cost(q, unit_cost).alias("cost"),
        M.gross_profit(q, price, unit_cost).alias("gross_profit"),
    )


@dataclass(frozen=True)
class Star:
    """The validated star schema: kept rows of each table."""

    stores: DataFrame
    products: DataFrame
    customers: DataFrame
    rates: DataFrame
    sales: DataFrame

    @classmethod
    def from_raw(cls, raw: RawTables) -> "Star":
        """Validate raw inputs without writing tables. Repeated sales keys are looked up at once."""
        return cls(
            stores=loading.store_table(raw.shops)[0],
            products=loading.product_table(raw.product_feed)[0],
            customers=loading.customer_table(raw.shoppers)[0],
            rates=loading.rates_table(raw.fx_rates),
            sales=loading.sales_table(raw.order_lines)[0],
        )

    @classmethod
    def from_database(cls, spark: SparkSession, database: str = loading.DATABASE) -> "Star":
        """Read a schema written by :func:`tillroll.plans.loading.load_star_schema`."""
        def table(name: str) -> DataFrame:
            return spark.table(f"`{database}`.`{name}`")

        return cls(table("store"), table("product"), table("customer"), table("exchange_rates"),
                   table("sales"))

    def lines(self, exclude_year: int | None = EXCLUDE_YEAR) -> DataFrame:
        return enriched_lines(self.sales, self.products, exclude_year)

    def register_views(self, prefix: str = "", exclude_year: int | None = EXCLUDE_YEAR) -> list[str]:
        """Name the tables and the analysed lines as temporary views for SQL users.

        Views are lazy: a query on ``lines`` runs the joins when it runs.
        """
        frames = {
            "store": self.stores, "product": self.products, "customer": self.customers,
            "exchange_rates": self.rates, "sales": self.sales, "lines": self.lines(exclude_year),
        }
        for name, frame in frames.items():
            frame.createOrReplaceTempView(prefix + name)
        return [prefix + name for name in frames]


# Reference SQL (DuckDB) for the analysed lines.
ENRICHED_LINES_SQL = star_sql("""
SELECT order_number, line, order_date, delivery_date, customer_key, store_key, product_key,
       quantity, currency, unit_cost_usd, unit_price_usd
FROM lines
""")
