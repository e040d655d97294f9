"""Data-quality checks on the raw tables.

Checks return the offending rows, so an empty result is a pass; the two profiles
(currencies per store, date coverage) describe the data instead. ``quality_audit``
runs every check once and reports how many rows each returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import ONLINE_STORE
from tillroll.operators.keys import FEW_KEYS, all_present, any_null, distinct_row_counts, split_by_repeats
from tillroll.plans.star_schema_sql import star_sql
from tillroll.plans.loading import ORDER_NUMBER_LENGTH, money_parse_failures
from tillroll.sources.raw import RawTables
from tillroll.session import checkpoint_root
from tillroll.sources.schemas import SALES_COLUMNS, SALES_KEY


def check_money_parse(product_feed: DataFrame) -> DataFrame:
    """Product feed rows whose cost or price text does not convert."""
    return money_parse_failures(product_feed)


def check_null_keys(order_lines: DataFrame) -> DataFrame:
    """Raw order lines, repeats included, whose order number or line is NULL."""
    return order_lines.select(*SALES_COLUMNS).filter(any_null(SALES_KEY))


def check_duplicate_keys(order_lines: DataFrame) -> DataFrame:
    """Keys on more than one raw line: ``n_rows`` lines, ``n_distinct`` different ones."""
    several = split_by_repeats(order_lines.select(*SALES_COLUMNS).filter(all_present(SALES_KEY)), SALES_KEY)[1]
    counts = distinct_row_counts(several, SALES_KEY)
    return counts.filter(F.col("n_rows") > 1)


def check_order_number_length(order_lines: DataFrame,
                              max_length: int = ORDER_NUMBER_LENGTH) -> DataFrame:
    """Raw lines whose order number has more characters than the key column holds."""
    n_chars = F.length("order_number")
    return order_lines.filter(n_chars > F.lit(max_length)).select(
        "order_number", "line", n_chars.cast("int").alias("n_chars"))


def unknown_keys(order_lines: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The distinct non-NULL values of ``column`` that ``keys`` lacks, looked up at once."""
    checkpoint_root(order_lines.sparkSession)
    used = order_lines.select(column).filter(F.col(column).isNotNull())
    unknown = used.join(keys.select(column), column, "left_anti").distinct().checkpoint()
    return F.broadcast(unknown) if unknown.count() <= FEW_KEYS else unknown


def orphan_flags(order_lines: DataFrame, shops: DataFrame, product_feed: DataFrame,
                 shoppers: DataFrame) -> DataFrame:
    """Every raw line with ``missing_store``, ``missing_product`` and ``missing_customer``.

    Only key columns meet the dimensions. The lines are then compared with the distinct
    keys found missing, few as a rule, so they need no shuffle and are never repeated.
    """
    flagged = order_lines.select(*SALES_COLUMNS)
    dimensions = {"store": ("store_key", shops), "product": ("product_key", product_feed),
                  "customer": ("customer_key", shoppers)}
    for name, (column, table) in dimensions.items():
        unknown = unknown_keys(order_lines, table, column).select(F.col(column).alias("_unknown"))
        flagged = flagged.join(unknown, F.col(column) == F.col("_unknown"), "left").withColumn(
            f"missing_{name}", F.col(column).isNull() | F.col("_unknown").isNotNull()).drop("_unknown")
    return flagged


def check_orphans(order_lines: DataFrame, shops: DataFrame, product_feed: DataFrame,
                  shoppers: DataFrame) -> DataFrame:
    """Raw lines missing their store, product or customer (NULL keys included).

    An OR of three flags: a line missing any one dimension is
    reported once. Chained anti joins would only find lines missing all three.
    """
    flagged = orphan_flags(order_lines, shops, product_feed, shoppers)
    return flagged.filter(F.col("missing_store") | F.col("missing_product") | F.col("missing_customer"))


def profile_store_currencies(order_lines: DataFrame) -> DataFrame:
    """Distinct non-NULL currency texts per store, most first."""
    pairs = order_lines.select("store_key", "currency").distinct()
    return (
        pairs.groupBy("store_key")
        .agg(F.count("currency").cast("bigint").alias("n_currencies"))
        .orderBy(F.col("n_currencies").desc(), F.col("store_key").asc_nulls_last())
    )


def online_undelivered(online_key: str = ONLINE_STORE):
    return (F.col("store_key") == F.lit(online_key)) & F.col("delivery_date").isNull()


def physical_delivered(online_key: str = ONLINE_STORE):
    return (
        F.col("delivery_date").isNotNull()
        & F.col("store_key").isNotNull()
        & (F.col("store_key") != F.lit(online_key))
    )


def check_online_undelivered(order_lines: DataFrame, online_key: str = ONLINE_STORE) -> DataFrame:
    """Online lines without a delivery date."""
    return order_lines.select(*SALES_COLUMNS).filter(online_undelivered(online_key))


def check_physical_delivered(order_lines: DataFrame, online_key: str = ONLINE_STORE) -> DataFrame:
    """Physical store lines that carry a delivery date (a NULL store is not reported)."""
    return order_lines.select(*SALES_COLUMNS).filter(physical_delivered(online_key))


def profile_date_range(order_lines: DataFrame) -> DataFrame:
    """First and last order date of the raw lines; one row, NULLs when empty."""
    return order_lines.agg(F.min("order_date").alias("first_order"),
                           F.max("order_date").alias("last_order"))


def store_area_offends(online_key: str = ONLINE_STORE):
    area = F.trim(F.col("square_meters")).try_cast("decimal(38,10)")
    return (F.col("store_key") != F.lit(online_key)) & (
        F.col("square_meters").isNull() | area.isNull() | (area == 0)
    )


def check_store_area(shops: DataFrame, online_key: str = ONLINE_STORE) -> DataFrame:
    """Physical stores whose floor area is missing, not a number, or zero."""
    return shops.filter(store_area_offends(online_key))


def check_rate_duplicates(fx_rates: DataFrame) -> DataFrame:
    """``(date, currency)`` pairs with several rate rows, and how many rates differ."""
    per_rate = fx_rates.groupBy("date", "currency", "rate").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_rate.groupBy("date", "currency")
        .agg(F.sum("n").cast("bigint").alias("n_rows"), F.count("rate").cast("bigint").alias("n_rates"))
        .filter(F.col("n_rows") > 1)
    )


AUDIT_CHECKS = (
    "check_money_parse", "check_null_keys", "check_duplicate_keys", "check_order_number_length",
    "check_orphans", "check_online_undelivered", "check_physical_delivered", "check_store_area",
    "check_rate_duplicates",
)


def quality_audit(raw: RawTables) -> DataFrame:
    """Offending rows per check, all nine checks present, ``passed`` when zero.

    The row-level checks on order lines share one scan with conditional counts;
    the others are single aggregates. All are unioned into one result.
    """
    lines = raw.order_lines
    row_level = lines.agg(
        F.count(F.when(any_null(SALES_KEY), 1)).alias("check_null_keys"),
        F.count(F.when(F.length("order_number") > ORDER_NUMBER_LENGTH, 1)).alias("check_order_number_length"),
        F.count(F.when(online_undelivered(), 1)).alias("check_online_undelivered"),
        F.count(F.when(physical_delivered(), 1)).alias("check_physical_delivered"),
    )
    stacked = row_level.select(F.expr(
        "stack(4, 'check_null_keys', check_null_keys, "
        "'check_order_number_length', check_order_number_length, "
        "'check_online_undelivered', check_online_undelivered, "
        "'check_physical_delivered', check_physical_delivered) as (check_name, offending_rows)"
    ))

    def counted(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("offending_rows")).select(
            F.lit(name).alias("check_name"), "offending_rows")

    parts = [
        stacked,
        counted("check_money_parse", check_money_parse(raw.product_feed)),
        counted("check_duplicate_keys", check_duplicate_keys(lines)),
        counted("check_orphans", check_orphans(lines, raw.shops, raw.product_feed, raw.shoppers)),
        counted("check_store_area", check_store_area(raw.shops)),
        counted("check_rate_duplicates", check_rate_duplicates(raw.fx_rates)),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.select(
        "check_name",
        F.col("offending_rows").cast("bigint").alias("offending_rows"),
        (F.col("offending_rows") == 0).alias("passed"),
    )


# Reference SQL (DuckDB) for the checks, over the raw tables registered as views.
CHECK_MONEY_PARSE_SQL = star_sql("""
SELECT product_key, unit_cost_usd, unit_price_usd, cost_value IS NULL AS cost_fails,
       price_value IS NULL AS price_fails
FROM feed_money WHERE cost_value IS NULL OR price_value IS NULL
""")

CHECK_NULL_KEYS_SQL = "SELECT * FROM order_lines WHERE order_number IS NULL OR line IS NULL"

CHECK_DUPLICATE_KEYS_SQL = """
WITH keyed AS (SELECT * FROM order_lines WHERE order_number IS NOT NULL AND line IS NOT NULL),
row_counts AS (SELECT order_number, line, count(*) AS n_rows FROM keyed GROUP BY order_number, line),
version_counts AS (
    SELECT order_number, line, count(*) AS n_distinct
    FROM (SELECT DISTINCT * FROM keyed) GROUP BY order_number, line
)
SELECT r.order_number, r.line, r.n_rows, v.n_distinct
FROM row_counts r JOIN version_counts v ON v.order_number = r.order_number AND v.line = r.line
WHERE r.n_rows > 1
"""

CHECK_ORDER_NUMBER_LENGTH_SQL = """
SELECT order_number, line, CAST(length(order_number) AS INTEGER) AS n_chars
FROM order_lines WHERE length(order_number) > 100
"""

CHECK_ORPHANS_SQL = """
SELECT * FROM (
    SELECT o.*,
        NOT EXISTS (SELECT 1 FROM shops s WHERE s.store_key = o.store_key) AS missing_store,
        NOT EXISTS (SELECT 1 FROM product_feed p WHERE p.product_key = o.product_key) AS missing_product,
        NOT EXISTS (SELECT 1 FROM shoppers c WHERE c.customer_key = o.customer_key) AS missing_customer
    FROM order_lines o
) WHERE missing_store OR missing_product OR missing_customer
"""

PROFILE_STORE_CURRENCIES_SQL = """
SELECT store_key, count(DISTINCT currency) AS n_currencies FROM order_lines GROUP BY store_key
"""

CHECK_ONLINE_UNDELIVERED_SQL = "SELECT * FROM order_lines WHERE store_key = '0' AND delivery_date IS NULL"

CHECK_PHYSICAL_DELIVERED_SQL = """
SELECT * FROM order_lines
WHERE delivery_date IS NOT NULL AND store_key IS NOT NULL AND store_key <> '0'
"""

PROFILE_DATE_RANGE_SQL = "SELECT min(order_date) AS first_order, max(order_date) AS last_order FROM order_lines"

CHECK_STORE_AREA_SQL = """
SELECT * FROM shops
WHERE store_key <> '0'
  AND (square_meters IS NULL
       OR try_cast(trim(square_meters) AS DECIMAL(38,10)) IS NULL
       OR try_cast(trim(square_meters) AS DECIMAL(38,10)) = 0)
"""

CHECK_RATE_DUPLICATES_SQL = """
SELECT date, currency, count(*) AS n_rows, count(DISTINCT rate) AS n_rates
FROM fx_rates GROUP BY date, currency HAVING count(*) > 1
"""

QUALITY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, CAST(count(*) AS BIGINT) AS offending_rows, count(*) = 0 AS passed "
    f"FROM ({sql.strip()}) AS found"
    for name, sql in [
        ("check_money_parse", CHECK_MONEY_PARSE_SQL),
        ("check_null_keys", CHECK_NULL_KEYS_SQL),
        ("check_duplicate_keys", CHECK_DUPLICATE_KEYS_SQL),
        ("check_order_number_length", CHECK_ORDER_NUMBER_LENGTH_SQL),
        ("check_orphans", CHECK_ORPHANS_SQL),
        ("check_online_undelivered", CHECK_ONLINE_UNDELIVERED_SQL),
        ("check_physical_delivered", CHECK_PHYSICAL_DELIVERED_SQL),
        ("check_store_area", CHECK_STORE_AREA_SQL),
        ("check_rate_duplicates", CHECK_RATE_DUPLICATES_SQL),
    ]
)
