"""The project's main run: load the star schema, then answer the ten business
questions and write each answer as a table.

The analysed lines are written once as ``enriched_sales`` and every answer reads
that table, so the joins and the key validation run once per run instead of once
per question. Orders per customer and sums by acquisition channel, which two answers
each need, are written once as well, and a lost executor costs at most the current answer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import ONLINE_STORE
from tillroll.plans import currency, customers, delivery, loading, products, sales, stores
from tillroll.plans.lines import Star
from tillroll.sources.raw import RawTables
from tillroll.sources.warehouse import replace_table


def latest_order_date(order_lines: DataFrame) -> dt.date | None:
    """The last order date of the delivered lines: the data's own 'today'.

    Reads only the date column of the raw lines, so it costs one narrow scan.
    """
    return order_lines.agg(F.max("order_date")).first()[0]


def busiest_country(shops: DataFrame, online_key: str = ONLINE_STORE) -> str | None:
    """The country with the most physical stores (ties broken alphabetically)."""
    row = (
        shops.filter((F.col("store_key") != online_key) & F.col("country").isNotNull())
        .groupBy("country").count()
        .orderBy(F.col("count").desc(), "country")
        .first()
    )
    return row["country"] if row else None


def business_questions_report(spark: SparkSession, raw: RawTables, database: str = loading.DATABASE,
                              as_of: dt.date | None = None, country: str | None = None,
                              exclude_year: int = 2021) -> DataFrame:
    """Answer every business question and write one table per answer.

    Returns one row per written answer: question number, table name and row count.
    """
    loaded = loading.load_star_schema(spark, raw, database)
    loaded.collect()
    star = Star.from_database(spark, database)
    lines = replace_table(star.lines(exclude_year), database, "enriched_sales")
    as_of = as_of or latest_order_date(raw.order_lines) or dt.date.today()
    country = country or busiest_country(star.stores)

    first = replace_table(customers.customer_first_purchase(lines), database, "customer_first_purchase")
    per_customer = replace_table(customers.customer_year_orders(lines), database, "customer_year_orders")
    cells = replace_table(customers.migration_cells(lines, first), database, "migration_cells")
    answers: list[tuple[int, str, DataFrame]] = [
        (1, "annual_performance", sales.annual_performance(lines)),
        (2, "store_ranking", stores.store_ranking(lines, star.stores, as_of)),
        (3, "channel_share", sales.channel_share(lines)),
        (4, "top_products_by_units", products.top_products_by_units(lines)),
        (4, "top_products_by_profit", products.top_products_by_profit(lines)),
        (4, "star_products", products.star_products(lines, star.products)),
        (5, "lead_time_summary", delivery.lead_time_summary(lines)),
        (6, "lead_time_bands", delivery.lead_time_bands(lines)),
        (7, "purchase_frequency", customers.purchase_frequency(lines, per_customer)),
        (8, "customer_frequency_bands", customers.customer_frequency_bands(lines, per_customer=per_customer)),
        (9, "fx_growth_gap", currency.fx_growth_gap(lines, star.rates)),
        (10, "customer_channel_count", customers.customer_channel_count(lines)),
        (10, "first_day_channel_count", customers.first_day_channel_count(lines)),
        (10, "channel_migration", customers.channel_migration(lines, first, cells)),
        (10, "new_customer_channel_migration", customers.new_customer_channel_migration(lines, first, cells)),
    ]
    if country is not None:
        answers.insert(2, (2, "store_country_drilldown",
                           stores.store_country_drilldown(lines, star.stores, country, as_of)))

    written = []
    for question, name, answer in answers:
        table = replace_table(answer, database, f"answer_{name}")
        written.append((question, f"{database}.answer_{name}", table.count()))
    return spark.createDataFrame(written, "question int, table_name string, rows bigint")
