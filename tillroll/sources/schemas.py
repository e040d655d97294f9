"""Declared schemas of the raw tables and of the clean product table.

Raw tables arrive with every key as text. Only the product feed changes type when
it is cleaned: its two money columns become ``decimal(10,3)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 3)
RATE = T.DecimalType(10, 5)
AMOUNT = T.DecimalType(38, 3)
LOCAL_AMOUNT = T.DecimalType(38, 8)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SHOPS = _schema(
    ("store_key", T.StringType()),
    ("country", T.StringType()),
    ("state", T.StringType()),
    ("square_meters", T.StringType()),
    ("open_date", T.DateType()),
)

PRODUCT_FEED = _schema(
    ("product_key", T.StringType()),
    ("name", T.StringType()),
    ("brand", T.StringType()),
    ("color", T.StringType()),
    ("unit_cost_usd", T.StringType()),
    ("unit_price_usd", T.StringType()),
    ("subcategory_key", T.StringType()),
    ("subcategory", T.StringType()),
    ("category_key", T.StringType()),
    ("category", T.StringType()),
)

PRODUCT = _schema(
    ("product_key", T.StringType()),
    ("name", T.StringType()),
    ("brand", T.StringType()),
    ("color", T.StringType()),
    ("unit_cost_usd", MONEY),
    ("unit_price_usd", MONEY),
    ("subcategory_key", T.StringType()),
    ("subcategory", T.StringType()),
    ("category_key", T.StringType()),
    ("category", T.StringType()),
)

FX_RATES = _schema(
    ("date", T.DateType()),
    ("currency", T.StringType()),
    ("rate", RATE),
)

SHOPPERS = _schema(
    ("customer_key", T.StringType()),
    ("gender", T.StringType()),
    ("name", T.StringType()),
    ("city", T.StringType()),
    ("state_code", T.StringType()),
    ("state", T.StringType()),
    ("zip_code", T.StringType()),
    ("country", T.StringType()),
    ("continent", T.StringType()),
    ("birthday", T.DateType()),
)

ORDER_LINES = _schema(
    ("order_number", T.StringType()),
    ("line", T.StringType()),
    ("order_date", T.DateType()),
    ("delivery_date", T.DateType()),
    ("customer_key", T.StringType()),
    ("store_key", T.StringType()),
    ("product_key", T.StringType()),
    ("quantity", T.IntegerType()),
    ("currency", T.StringType()),
)

BRANCHES = _schema(
    ("branch_id", T.LongType()),
    ("country", T.StringType()),
    ("state", T.StringType()),
    ("open_date", T.DateType()),
)

BRANCH_SALES = _schema(
    ("sale_id", T.LongType()),
    ("branch_id", T.LongType()),
    ("sale_date", T.DateType()),
    ("product_key", T.StringType()),
    ("quantity", T.IntegerType()),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "shops": SHOPS,
    "product_feed": PRODUCT_FEED,
    "fx_rates": FX_RATES,
    "shoppers": SHOPPERS,
    "order_lines": ORDER_LINES,
}

# Tables of a second chain, whose branches are all physical.
BRANCH_SCHEMAS: dict[str, T.StructType] = {"branches": BRANCHES, "branch_sales": BRANCH_SALES}

SALES_COLUMNS = ORDER_LINES.fieldNames()
SALES_KEY = ["order_number", "line"]
