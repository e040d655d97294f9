"""Loading the raw tables into the keyed star schema.

Each ``*_table`` function is a pure transformation returning ``(kept, rejected)``;
each ``load_*`` function runs it and writes the table and its quarantine,
replacing any earlier version, so a rerun after a stop gives the same tables.

Rules:

* stores, products, customers: a row is rejected when its key is NULL or shared
  with another row (then every row with that key goes); products are also
  rejected when either money text fails the money rule;
* sales: exact repeats count as one row; a distinct row is rejected when a key
  part is NULL, the order number is longer than the key column allows, or another
  different row has the same ``(order_number, line)`` (then all rows of the key go);
* exchange rates have no key and are kept as delivered; repeated
  ``(date, currency)`` pairs are reported beside the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import money_fails, money_to_decimal
from tillroll.operators.constraints import enforce_max_length, enforce_primary_key
from tillroll.operators.keys import any_null, keyed_versions, split_by_repeats, split_unique_keys
from tillroll.plans.star_schema_sql import star_sql
from tillroll.sources.raw import RawTables
from tillroll.sources.schemas import (
    FX_RATES, PRODUCT, PRODUCT_FEED, SALES_COLUMNS, SALES_KEY, SHOPPERS, SHOPS,
)
from tillroll.sources.warehouse import ensure_database, replace_table

ORDER_NUMBER_LENGTH = 100
DATABASE = "retail"


# ---------------------------------------------------------------- transformations

def clean_money(product_feed: DataFrame) -> DataFrame:
    """Product key with cost and price as ``decimal(10,3)``, NULL where text fails."""
    return product_feed.select(
        "product_key",
        money_to_decimal(F.col("unit_cost_usd")).alias("unit_cost_usd"),
        money_to_decimal(F.col("unit_price_usd")).alias("unit_price_usd"),
    )


def money_parse_failures(product_feed: DataFrame) -> DataFrame:
    """Feed rows whose cost or price text fails the money rule, with one flag each."""
    flagged = product_feed.select(
        "product_key", "unit_cost_usd", "unit_price_usd",
        money_fails(F.col("unit_cost_usd")).alias("cost_fails"),
        money_fails(F.col("unit_price_usd")).alias("price_fails"),
    )
    return flagged.filter(F.col("cost_fails") | F.col("price_fails"))


def store_table(shops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stores keyed by ``store_key``; text kept exactly as delivered."""
    return split_unique_keys(shops.select(*SHOPS.fieldNames()), ["store_key"])


def customer_table(shoppers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customers keyed by ``customer_key``; values kept exactly as delivered."""
    return split_unique_keys(shoppers.select(*SHOPPERS.fieldNames()), ["customer_key"])


def product_table(product_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Products keyed by ``product_key`` with decimal cost and price.

    The money check runs on the text before any retyping; rows that fail it are
    rejected with their text intact.
    """
    feed = product_feed.select(*PRODUCT_FEED.fieldNames())
    checked = feed.withColumn(
        "_money_ok",
        ~money_fails(F.col("unit_cost_usd")) & ~money_fails(F.col("unit_price_usd")),
    )
    keyed, rejected_keys = split_unique_keys(checked, ["product_key"])
    kept = keyed.filter(F.col("_money_ok")).select(
        *[
            money_to_decimal(F.col(c)).alias(c) if c in ("unit_cost_usd", "unit_price_usd") else F.col(c)
            for c in PRODUCT.fieldNames()
        ]
    )
    bad_money = keyed.filter(~F.col("_money_ok")).drop("_money_ok").withColumn(
        "reason", F.lit("money text does not convert"))
    rejected = rejected_keys.drop("_money_ok").unionByName(bad_money)
    return kept, rejected


def sales_table(order_lines: DataFrame,
                max_key_length: int = ORDER_NUMBER_LENGTH) -> tuple[DataFrame, DataFrame]:
    """Sales keyed by ``(order_number, line)``.

    Rows that are alone with their key are kept as they are. The others are few as a
    rule and take one aggregation on the key: its rows are one distinct row exactly when
    the smallest and largest whole row agree. Rejected rows are the distinct rows of
    NULL, too long or conflicting keys.
    """
    lines = order_lines.select(*SALES_COLUMNS)
    payload = [c for c in SALES_COLUMNS if c not in SALES_KEY]
    bad_key = any_null(SALES_KEY) | (F.length("order_number") > F.lit(max_key_length))
    alone, several = split_by_repeats(lines.filter(~bad_key), SALES_KEY)

    versions = keyed_versions(several, SALES_KEY, payload)
    single = F.col("low").eqNullSafe(F.col("high"))
    kept = alone.unionByName(versions.filter(single).select(
        *[F.col(c) if c in SALES_KEY else F.col(f"low.{c}").alias(c) for c in SALES_COLUMNS]
    ))

    candidates = several.distinct()
    conflicting = (
        candidates.groupBy(*SALES_KEY).agg(F.count(F.lit(1)).alias("n_distinct"))
        .filter(F.col("n_distinct") > 1).select(*SALES_KEY)
    )
    reason = (
        F.when(any_null(SALES_KEY), F.lit("null key"))
        .otherwise(F.lit(f"order number longer than {max_key_length}"))
    )
    rejected = (
        lines.filter(bad_key).distinct().withColumn("reason", reason)
        .unionByName(
            candidates.join(conflicting, SALES_KEY, "left_semi")
            .withColumn("reason", F.lit("conflicting rows"))
        )
    )
    return kept, rejected


def rate_repeats(fx_rates: DataFrame) -> DataFrame:
    """``(date, currency)`` pairs held by more than one rate row, with ``n_rows``."""
    return (
        fx_rates.groupBy("date", "currency")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )


def rates_table(fx_rates: DataFrame) -> DataFrame:
    """Exchange rates as delivered, repeats included."""
    return fx_rates.select(*FX_RATES.fieldNames())


# ---------------------------------------------------------------- writes

@dataclass(frozen=True)
class LoadResult:
    table_name: str
    rows_read: int
    rows_written: int
    rows_rejected: int


def _write_with_quarantine(spark: SparkSession, source: DataFrame, kept: DataFrame,
                           rejected: DataFrame | None, database: str, table: str,
                           keys: list[str] | None = None) -> LoadResult:
    """Write the kept rows and the quarantine.

    With ``keys`` the kept rows are checked against the primary key first and the
    write is refused if it fails; the split above already guarantees it, so this
    is a gate against a broken rule, costing one aggregation on the key.
    """
    ensure_database(spark, database)
    if keys:
        enforce_primary_key(kept, keys)
    written = replace_table(kept, database, table)
    rejected_rows = 0
    if rejected is not None:
        quarantine = replace_table(rejected, database, f"{table}_quarantine")
        rejected_rows = quarantine.count()
    return LoadResult(table, source.count(), written.count(), rejected_rows)


def load_stores(spark: SparkSession, shops: DataFrame, database: str = DATABASE) -> LoadResult:
    kept, rejected = store_table(shops)
    return _write_with_quarantine(spark, shops, kept, rejected, database, "store", ["store_key"])


def load_products(spark: SparkSession, product_feed: DataFrame,
                  database: str = DATABASE) -> LoadResult:
    kept, rejected = product_table(product_feed)
    return _write_with_quarantine(spark, product_feed, kept, rejected, database, "product",
                                  ["product_key"])


def load_customers(spark: SparkSession, shoppers: DataFrame,
                   database: str = DATABASE) -> LoadResult:
    """Load the customer table. Only rows that may share their key are shuffled whole."""
    rows = shoppers.select(*SHOPPERS.fieldNames())
    alone, several = split_by_repeats(rows.filter(F.col("customer_key").isNotNull()), ["customer_key"])
    kept, rejected = customer_table(several.unionByName(rows.filter(F.col("customer_key").isNull())))
    kept = alone.unionByName(kept)
    return _write_with_quarantine(spark, shoppers, kept, rejected, database, "customer")


def load_exchange_rates(spark: SparkSession, fx_rates: DataFrame,
                        database: str = DATABASE) -> LoadResult:
    ensure_database(spark, database)
    replace_table(rate_repeats(fx_rates), database, "exchange_rates_repeats")
    return _write_with_quarantine(spark, fx_rates, rates_table(fx_rates), None, database,
                                  "exchange_rates")


def load_sales(spark: SparkSession, order_lines: DataFrame, database: str = DATABASE,
               max_key_length: int = ORDER_NUMBER_LENGTH, verify_keys: bool = False) -> LoadResult:
    """Load the sales table. ``verify_keys`` re-checks the written key and the key
    length, an extra pass over the table that the key rules already make redundant."""
    kept, rejected = sales_table(order_lines, max_key_length)
    if verify_keys:
        enforce_max_length(kept, {"order_number": max_key_length})
    return _write_with_quarantine(spark, order_lines, kept, rejected, database, "sales",
                                  SALES_KEY if verify_keys else None)


def load_star_schema(spark: SparkSession, raw: RawTables, database: str = DATABASE) -> DataFrame:
    """Load all five tables and report rows read, written and rejected per table.

    For sales, exact repeats that collapse are read but neither written nor
    rejected.
    """
    results = [
        load_stores(spark, raw.shops, database),
        load_products(spark, raw.product_feed, database),
        load_customers(spark, raw.shoppers, database),
        load_exchange_rates(spark, raw.fx_rates, database),
        load_sales(spark, raw.order_lines, database),
    ]
    return spark.createDataFrame(
        [(r.table_name, r.rows_read, r.rows_written, r.rows_rejected) for r in results],
        "table_name string, rows_read bigint, rows_written bigint, rows_rejected bigint",
    )


# Reference SQL (DuckDB) for the loaded tables, over the raw tables as views.
CLEAN_MONEY_SQL = star_sql(
    "SELECT product_key, cost_value AS unit_cost_usd, price_value AS unit_price_usd FROM feed_money")
LOAD_STORES_SQL = star_sql("SELECT * FROM stores")
LOAD_PRODUCTS_SQL = star_sql("SELECT * FROM products")
LOAD_CUSTOMERS_SQL = star_sql("SELECT * FROM customers")
LOAD_EXCHANGE_RATES_SQL = "SELECT date, currency, rate FROM fx_rates"
LOAD_SALES_SQL = star_sql("SELECT * FROM sales")
LOAD_STAR_SCHEMA_SQL = star_sql("""
SELECT 'store' AS table_name, (SELECT count(*) FROM shops) AS rows_read,
       (SELECT count(*) FROM stores) AS rows_written,
       (SELECT count(*) FROM shops) - (SELECT count(*) FROM stores) AS rows_rejected
UNION ALL
SELECT 'product', (SELECT count(*) FROM product_feed), (SELECT count(*) FROM products),
       (SELECT count(*) FROM product_feed) - (SELECT count(*) FROM products)
UNION ALL
SELECT 'customer', (SELECT count(*) FROM shoppers), (SELECT count(*) FROM customers),
       (SELECT count(*) FROM shoppers) - (SELECT count(*) FROM customers)
UNION ALL
SELECT 'exchange_rates', (SELECT count(*) FROM fx_rates), (SELECT count(*) FROM fx_rates), 0
UNION ALL
SELECT 'sales', (SELECT count(*) FROM order_lines), (SELECT count(*) FROM sales),
       (SELECT count(*) FROM distinct_order_lines) - (SELECT count(*) FROM sales)
""")
